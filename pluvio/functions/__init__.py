"""Column expressions: date readings, exact rounding and text helpers."""
