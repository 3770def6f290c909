"""LLM training data preparation: filtering, deduplication, scoring, mixing, formatting and packing.

Unless documented otherwise, document operators read only the ``doc_id`` (integer) and ``text`` columns, so extra
columns may have any name. Null text is treated as an empty string, null or duplicate ``doc_id`` values are passed
through like any other, text is never truncated, and empty input produces empty output.
"""
