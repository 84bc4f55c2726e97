"""Reusable DataFrame operators that are table-agnostic and robust to data skew."""
