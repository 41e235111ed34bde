"""Column expressions for text, prices, names, dates, URLs and HTML."""
