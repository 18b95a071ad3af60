"""Column expressions: frame decoding, body checks and value formats."""
