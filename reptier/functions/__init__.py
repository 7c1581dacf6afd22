"""Column expressions: dates, labels, rates and segment keys."""
