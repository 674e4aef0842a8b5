"""Column expressions for dates, percentages, names, labels and row-level rules."""
