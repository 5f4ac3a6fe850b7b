"""Column expressions: record parsing, cleaning, tokens, Porter stems, ISO 8601 timestamps."""
