"""Column expressions: strict conversions, text normalisation and amounts."""
