"""Column expressions and join helpers shared by readers and operators."""
