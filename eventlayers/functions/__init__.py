"""Column expressions shared by all operators. None depends on the session time zone."""
