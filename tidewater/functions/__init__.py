"""Column-level functions: decoding, encoding, time arithmetic and text formatting."""
