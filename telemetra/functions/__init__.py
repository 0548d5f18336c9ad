"""Column expressions shared by the operators: numeric text, ISO times, JSON values, hashing."""
