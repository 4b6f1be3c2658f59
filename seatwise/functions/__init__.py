"""Column expressions shared by the operators: divisors, parsing, recoding, formatting."""
