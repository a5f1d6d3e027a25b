"""Column expressions: value rendering, cleaning and verdict rules."""
