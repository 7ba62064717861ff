"""Reusable DataFrame operators: they take keys, order and clock as parameters."""
