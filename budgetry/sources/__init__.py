"""Readers, cleaning and validation of the raw assumption tables, and result sinks."""
