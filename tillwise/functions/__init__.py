"""Column expressions for text normalization, parsing, dates, money and business rules."""
