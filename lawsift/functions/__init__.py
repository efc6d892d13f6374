"""Column expressions (and the few vectorised helpers) shared by the operators."""
