"""Resource limits that keep a template's time and memory usage proportional to the conversation size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from lakemill.llm.chat.syntax import TemplateError, as_text

# Cost is measured in characters read or written. A typical template processes each character a few times.
BASE_BUDGET = 1 << 24
BUDGET_PER_CHARACTER = 64
LOOP_ITERATION_COST = 16
# These functions only access or inspect a value and never copy it.
ZERO_COST_FUNCTIONS = frozenset({"default", "entry", "first", "last", "length", "not"})


class RenderBudget:
    """The remaining cost budget for one render. It scales with input size, so length alone never exhausts it."""

    def __init__(self, inputs: Any):
        self._left = BASE_BUDGET + BUDGET_PER_CHARACTER * size_of(inputs)

    def spend(self, cost: int) -> None:
        """Deduct the cost of an upcoming operation, raising ``TemplateError`` if it exceeds the budget."""
        self._left -= cost
        if self._left < 0:
            raise TemplateError(
                "The template does far more work than the size of the conversation warrants"
            )


def size_of(value: Any) -> int:
    """Recursively estimate a value's size as its character count plus one per element."""
    if isinstance(value, str):
        return len(value) + 1
    if isinstance(value, dict):
        return sum(map(len, value)) + sum(map(size_of, value.values())) + 1
    if isinstance(value, list):
        return sum(map(size_of, value)) + 1
    return value.bit_length() + 1 if isinstance(value, int) else 1


def estimate_cost(function: str, arguments: Sequence[Any]) -> int:
    """Estimate an upper bound on a function call's run time and output size, up to a small constant factor."""
    match function, arguments:
        case "replace", (value, str(old), str(new)):
            return size_of(value) + as_text(value).count(old) * len(new)
        case "join", (items, separator):
            return size_of(items) + (len(items or ()) + 1) * size_of(separator)
        case "slice", (list(items), _, _):
            return len(items)
    return sum(map(size_of, arguments))
