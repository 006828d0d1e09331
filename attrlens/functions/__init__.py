"""Column expressions and per-batch helpers shared by the operators."""
