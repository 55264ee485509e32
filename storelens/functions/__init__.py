"""Column expressions and label rules."""
