"""Column functions: text clean-up, lenient parsing, special functions."""
