"""Column expressions: arithmetic, parsing, aggregates and insurance business rules."""
