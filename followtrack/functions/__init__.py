"""Column expressions: response parsing, timestamp text and text normalisation."""
