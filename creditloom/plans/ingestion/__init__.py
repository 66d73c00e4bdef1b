"""Loan ingestion: raw CSV extracts, the servicing feed, and working extracts of the loan book."""
