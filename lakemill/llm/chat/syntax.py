"""Template AST nodes, and the operators and filters available to templates.

Values are strings, integers, booleans, None, lists and mappings. Dot and index access look up items, never Python
attributes, and only the functions listed here can be called. Templates therefore cannot run arbitrary code or
access files.
"""

from __future__ import annotations

import json
import operator
import re
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """Raised when a template is malformed or cannot render the given conversation."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Call:
    """A call to an operator or filter in ``FUNCTIONS``."""

    function: str
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """``then if test else otherwise``. A missing branch evaluates to the test's value, as in ``and`` and ``or``."""

    test: Expression
    then: Expression | None
    otherwise: Expression | None


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class For:
    name: str
    items: Expression
    body: Block


@dataclass(frozen=True)
class Generation:
    """Marks its rendered body as text that the model should learn to generate."""

    body: Block


Expression = Constant | Variable | Call | Conditional
Statement = Output | Assign | If | For | Generation
Block = tuple[Statement, ...]


def as_text(value: Any) -> str:
    """Convert a value to its rendered string. None, which also represents undefined values, renders as empty."""
    return "" if value is None else str(value)


def escape_markers(value: Any) -> str:
    """Escape every ``<|`` by inserting a backslash, adding one more to markers that are already escaped."""
    return re.sub(r"<(?=\\*\|)", r"<\\", as_text(value))


def unescape_markers(text: str) -> str:
    """Reverse ``escape_markers``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def escape_line(value: Any) -> str:
    """Escape backslashes and newlines as well as markers, so that the value stays on one line."""
    return escape_markers(as_text(value).replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    """Reverse ``escape_line``."""
    return re.sub(
        r"\\(.)",
        lambda match: "\n" if match[1] == "n" else match[1],
        unescape_markers(text),
    )


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    in_bounds = (
        isinstance(container, str | list)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if in_bounds else None


def _raise_template_error(message: Any) -> None:
    raise TemplateError(as_text(message))


FILTERS = {
    "capitalize": lambda value: as_text(value).capitalize(),
    "default": lambda value, fallback="": fallback if value is None else value,
    "escape_line": escape_line,
    "escape_markers": escape_markers,
    "fail": _raise_template_error,
    "first": lambda items: _get_item(items, 0),
    "join": lambda items, separator="": as_text(separator).join(
        map(as_text, items or ())
    ),
    "last": lambda items: _get_item(items, -1),
    "length": lambda items: len(items or ()),
    "lower": lambda value: as_text(value).lower(),
    "replace": lambda value, old, new: as_text(value).replace(old, new),
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "trim": lambda value: as_text(value).strip(),
    "upper": lambda value: as_text(value).upper(),
}
FUNCTIONS = FILTERS | {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, items: item in (items or ()),
    "not": operator.not_,
    "~": lambda left, right: as_text(left) + as_text(right),
    "+": operator.add,
    "-": operator.sub,
    "//": operator.floordiv,
    "%": lambda left, right: operator.index(left) % right,
    "entry": _get_item,
    "slice": lambda items, start, stop: items[start:stop],
    "list": lambda *items: list(items),
}
