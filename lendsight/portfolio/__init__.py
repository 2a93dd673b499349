"""Loan book reports: repayments, yields, exposure, trends and borrower behaviour."""
