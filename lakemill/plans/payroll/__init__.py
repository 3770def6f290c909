"""Bonuses, taxable income and lookups on the employee table."""
