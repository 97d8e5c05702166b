"""Column expressions shared by the shop reports."""
