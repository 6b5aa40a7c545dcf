"""End-to-end jobs over a data folder: each reads the landed tables and returns a DataFrame."""
