"""Readers for the lake tables and the raw exports."""
