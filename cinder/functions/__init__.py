"""Column expressions: payload parsing, word splitting and scalar helpers."""
