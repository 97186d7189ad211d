"""End-to-end jobs: read a table folder, return a report DataFrame."""
