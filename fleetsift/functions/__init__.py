"""Column expressions for timestamps, numbers, labels and CSV text."""
