"""Column expressions: text, numbers, dates, booleans, masks, URLs, names."""
