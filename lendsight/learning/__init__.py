"""Models trained on the loan book and its observed defaults."""
