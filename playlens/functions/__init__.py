"""Column expressions shared by the operators: calendar arithmetic and path steps."""
