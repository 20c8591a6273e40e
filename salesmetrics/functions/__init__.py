"""Column expressions: event parsing, exact money, display text and event time."""
