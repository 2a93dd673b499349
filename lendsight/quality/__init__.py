"""Data quality checks for the delivered files and the loan book."""
