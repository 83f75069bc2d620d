"""Table-level operators over tiles, put logs and images."""
