"""Column expressions for text, prices, URLs and spreadsheet cells, plus markup parsers."""
