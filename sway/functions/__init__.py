"""Column expressions: dates, scoring rules, buckets and profile ratios."""
