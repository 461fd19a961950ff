"""Shared DataFrame operators, designed to handle heavily skewed keys."""
