"""Column expressions: string parsing, code mappings, date arithmetic and rate formulas."""
