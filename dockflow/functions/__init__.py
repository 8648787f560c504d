"""Column expressions: labels, calendar parts, parsing and seeded hashing."""
