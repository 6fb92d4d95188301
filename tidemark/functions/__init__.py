"""Column-level functions: line parsers and tokenisers."""
