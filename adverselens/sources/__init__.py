"""Readers for landed report tables, the vocabulary and reference sources, and writers."""
