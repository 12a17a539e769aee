"""Column expressions: cleaning of raw text and metric formulas."""
