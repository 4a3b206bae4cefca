"""Column expressions: text normalisation, date parsing and return arithmetic."""
