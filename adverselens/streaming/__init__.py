"""Incremental and streaming maintenance of the cleaned patient table."""
