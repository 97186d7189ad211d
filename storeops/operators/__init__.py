"""DataFrame-to-DataFrame building blocks, one module per domain."""
