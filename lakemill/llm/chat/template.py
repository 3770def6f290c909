"""Compile templates into Python closures, without generating or evaluating source code.

The syntax follows common chat templates::

    {{ value }}   {# comment #}   {% set name = value %}
    {% if test %} {% elif test %} {% else %} {% endif %}
    {% for item in items %} {% endfor %}       with loop.index, index0, first, last and length
    {% generation %} {% endgeneration %}       marks text to include in the loss

Expressions support item access, slices, comparisons, ``and or not in + - // % ~``, ``a if test else b``, and
filters applied with ``|``. A dash, as in ``{%-`` or ``-}}``, strips whitespace on that side. Variables set in a loop
are scoped to one iteration. Each render is limited by a ``RenderBudget``, so that no template can exhaust an
executor's memory or tie up a core.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from lakemill.llm.chat.allowance import (
    ZERO_COST_FUNCTIONS,
    LOOP_ITERATION_COST,
    RenderBudget,
    estimate_cost,
)
from lakemill.llm.chat.folding import EVALUATION_ERRORS, fold
from lakemill.llm.chat.parser import parse
from lakemill.llm.chat.syntax import (
    FUNCTIONS,
    Call,
    Assign,
    Block,
    Conditional,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Output,
    Statement,
    TemplateError,
    Variable,
    as_text,
)


class Rendered(NamedTuple):
    """Rendered text, with the start and end offsets (in code points) of each generation span."""

    text: str
    loss_spans: list[tuple[int, int]]


@dataclass
class _RenderBuffer:
    allowance: RenderBudget
    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.allowance.spend(len(text) + 1)
        self.parts.append(text)
        self.length += len(text)


# The render budget is stored in the scope under a key that is not a valid variable name.
_BUDGET_KEY = "<allowance>"
_Scope = dict[str, Any]
_CompiledExpression = Callable[[_Scope], Any]
_CompiledStatement = Callable[[_Scope, _RenderBuffer], None]


class Template:
    """A compiled template. ``constants`` are JSON values shared by all conversations."""

    def __init__(self, source: str, **constants: Any):
        self._source = source
        self._constants = json.loads(json.dumps(constants))
        try:
            self.tree = fold(parse(source), dict(self._constants))
            self._run = _compile_block(self.tree)
        except RecursionError:
            raise TemplateError("The template is nested too deeply") from None

    def __reduce__(self) -> tuple:
        """Pickle the template as its source and constants, to be recompiled on the executors."""
        return partial(Template, self._source, **self._constants), ()

    def render(self, messages: list[dict[str, Any]]) -> Rendered:
        """Render a conversation, exposed to the template as ``messages``."""
        context = {"messages": messages, **self._constants}
        buffer = _RenderBuffer(RenderBudget(context))
        try:
            self._run({**context, _BUDGET_KEY: buffer.allowance}, buffer)
        except EVALUATION_ERRORS as error:
            raise TemplateError(str(error)) from error
        return Rendered("".join(buffer.parts), buffer.spans)


def _compile_block(block: Block) -> _CompiledStatement:
    steps = [_compile_statement(statement) for statement in block]

    def run(scope: _Scope, buffer: _RenderBuffer) -> None:
        for step in steps:
            step(scope, buffer)

    return steps[0] if len(steps) == 1 else run


def _compile_statement(statement: Statement) -> _CompiledStatement:
    match statement:
        case Output(Constant(value)):
            text = as_text(value)
            return lambda scope, buffer: buffer.write(text)
        case Output(value):
            evaluate = _compile_expression(value)
            return lambda scope, buffer: buffer.write(as_text(evaluate(scope)))
        case Assign(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, buffer: scope.update({name: evaluate(scope)})
        case If(test, then, otherwise):
            condition = _compile_expression(test)
            run_then = _compile_block(then)
            run_else = _compile_block(otherwise)
            return lambda scope, buffer: (run_then if condition(scope) else run_else)(
                scope, buffer
            )
        case For(name, items, body):
            return _compile_loop(name, _compile_expression(items), _compile_block(body))
        case Generation(body):
            return _compile_generation(_compile_block(body))


def _compile_loop(
    name: str, eval_items: _CompiledExpression, run_body: _CompiledStatement
) -> _CompiledStatement:
    def run(scope: _Scope, buffer: _RenderBuffer) -> None:
        items = eval_items(scope) or ()
        length = len(items)
        buffer.allowance.spend(length * LOOP_ITERATION_COST)
        for index, item in enumerate(items, 1):
            loop = {
                "index": index,
                "index0": index - 1,
                "first": index == 1,
                "last": index == length,
                "length": length,
            }
            run_body({**scope, "loop": loop, name: item}, buffer)

    return run


def _compile_generation(run_body: _CompiledStatement) -> _CompiledStatement:
    def run(scope: _Scope, buffer: _RenderBuffer) -> None:
        start = buffer.length
        span_index = len(buffer.spans)
        run_body(scope, buffer)
        buffer.spans[span_index:] = [(start, buffer.length)]

    return run


def _compile_expression(expression: Expression) -> _CompiledExpression:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            return lambda scope: scope.get(name)
        case Call(name, (argument, Constant(value))) if name in ZERO_COST_FUNCTIONS:
            function = FUNCTIONS[name]
            evaluate = _compile_expression(argument)
            return lambda scope: function(evaluate(scope), value)
        case Call(name, arguments):
            return _compile_call(
                name, [_compile_expression(argument) for argument in arguments]
            )
        case Conditional(test, None, otherwise):
            first, second = _compile_expression(test), _compile_expression(otherwise)
            return lambda scope: first(scope) or second(scope)
        case Conditional(test, then, None):
            first, second = _compile_expression(test), _compile_expression(then)
            return lambda scope: first(scope) and second(scope)
        case Conditional(test, then, otherwise):
            condition, first, second = map(_compile_expression, (test, then, otherwise))
            return lambda scope: first(scope) if condition(scope) else second(scope)


def _compile_call(
    name: str, operands: list[_CompiledExpression]
) -> _CompiledExpression:
    function = FUNCTIONS[name]
    is_zero_cost = name in ZERO_COST_FUNCTIONS

    def apply(scope: _Scope) -> Any:
        arguments = [evaluate(scope) for evaluate in operands]
        if not is_zero_cost:
            scope[_BUDGET_KEY].spend(estimate_cost(name, arguments))
        return function(*arguments)

    return apply
