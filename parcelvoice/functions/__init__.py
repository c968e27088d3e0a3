"""Column expressions: type conversion, text matching, dates, measures and distances."""
