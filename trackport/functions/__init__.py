"""Column expressions: export formats and keys, row text, digests and checksums."""
