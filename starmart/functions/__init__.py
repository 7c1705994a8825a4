"""Column expressions: time, identifiers, numbers and text."""
