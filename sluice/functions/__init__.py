"""Column expressions: CSV field splitting, strict value parsing, wire encoding."""
