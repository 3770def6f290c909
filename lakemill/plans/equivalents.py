"""DuckDB SQL equivalents of the predefined queries.

Each SQL file is stored next to its query and serves as a reference implementation for tests to compare against.
Within a file, the ``{{name}}`` placeholder expands to the statement in ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_equivalent(name: str) -> bool:
    """Return whether a SQL equivalent exists for ``name``."""
    return name in _FILES


def equivalent_sql(name: str) -> str:
    """Return the statement in ``name.sql`` with placeholders recursively expanded into subqueries."""
    statement = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{equivalent_sql(match[1])})", statement
    )
