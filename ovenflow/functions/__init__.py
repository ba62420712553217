"""Column expressions for parsing dirty text fields, calendar labels and request bodies."""
