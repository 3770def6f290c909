"""Defaults shared by the built-in runs."""

from datetime import datetime

# Default as-of timestamp, used in place of the current time so that results are reproducible.
AS_OF = datetime(2025, 9, 8, 12)
