"""Data masking and maintenance for the cardholder table."""
