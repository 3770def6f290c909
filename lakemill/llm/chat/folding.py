"""Constant folding: precompute the parts of a template that do not depend on the conversation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from typing import Any

from lakemill.llm.chat.allowance import estimate_cost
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
    Variable,
    as_text,
)

EVALUATION_ERRORS = (
    TypeError,
    ValueError,
    LookupError,
    ArithmeticError,
    RecursionError,
)
# More expensive calls are deferred to render time, where they count against the render budget.
_MAX_FOLDING_COST = 1 << 14


def fold(block: Block, constants: dict[str, Any]) -> Block:
    """Fold constant expressions, eliminate dead branches and merge adjacent text output.

    ``constants`` holds the variable values known on entry to the block and is updated in place to those known on exit.
    """
    folded: list[Statement] = []
    for statement in block:
        for result in _fold_statement(statement, constants):
            match folded[-1:], result:
                case [Output(Constant(previous))], Output(Constant(current)):
                    folded[-1] = Output(Constant(as_text(previous) + as_text(current)))
                case _:
                    folded.append(result)
    return tuple(folded)


def _fold_statement(
    statement: Statement, constants: dict[str, Any]
) -> Iterator[Statement]:
    match statement:
        case Output(value):
            yield from map(Output, _flatten_concat(_fold_expression(value, constants)))
        case Assign(name, value):
            value = _fold_expression(value, constants)
            constants.pop(name, None)
            if isinstance(value, Constant):
                constants[name] = value.value
            yield Assign(name, value)
        case If(test, then, otherwise):
            yield from _fold_if(
                _fold_expression(test, constants), then, otherwise, constants
            )
        case For(name, items, body):
            body_constants = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            yield For(
                name, _fold_expression(items, constants), fold(body, body_constants)
            )
        case Generation(body):
            yield Generation(fold(body, constants))


def _fold_if(
    test: Expression, then: Block, otherwise: Block, constants: dict[str, Any]
) -> Block:
    if isinstance(test, Constant):
        return fold(then if test.value else otherwise, constants)
    then_scope = dict(constants)
    folded = If(test, fold(then, then_scope), fold(otherwise, constants))
    for name in [
        name
        for name in constants
        if name not in then_scope or then_scope[name] is not constants[name]
    ]:
        del constants[name]
    return (folded,)


def _fold_expression(
    expression: Expression | None, constants: dict[str, Any]
) -> Expression | None:
    match expression:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Call(function, arguments):
            arguments = tuple(
                _fold_expression(argument, constants) for argument in arguments
            )
            if all(isinstance(argument, Constant) for argument in arguments):
                values = [argument.value for argument in arguments]
                # Defer errors to render time, since this expression may never be evaluated.
                with suppress(*EVALUATION_ERRORS):
                    if estimate_cost(function, values) <= _MAX_FOLDING_COST:
                        return Constant(FUNCTIONS[function](*values))
            return Call(function, arguments)
        case Conditional(test, then, otherwise):
            test, then, otherwise = (
                _fold_expression(child, constants) for child in (test, then, otherwise)
            )
            if isinstance(test, Constant):
                return (then if test.value else otherwise) or test
            return Conditional(test, then, otherwise)
    return expression


def _flatten_concat(expression: Expression) -> Iterator[Expression]:
    """Yield the operands of a ``~`` chain so they can be rendered without building the concatenated string."""
    if isinstance(expression, Call) and expression.function == "~":
        for argument in expression.arguments:
            yield from _flatten_concat(argument)
    else:
        yield expression
