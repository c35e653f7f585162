"""Column expressions: parsers, scores, aggregates and probability distributions."""
