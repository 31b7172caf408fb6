"""Column expressions shared by the operators (tokenising, path parsing, safe ratios)."""
