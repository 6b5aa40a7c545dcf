"""Operators for preparing training text: quality, duplicates, contamination, mixing."""
