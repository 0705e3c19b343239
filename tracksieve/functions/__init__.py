"""Column expressions. All are evaluated per row and require no shuffle."""
