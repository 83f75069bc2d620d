"""Column functions: Z-order keys, key parsing, payload digests and codecs."""
