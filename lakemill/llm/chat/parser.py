"""Tokenizer and recursive descent parser that convert template source into an abstract syntax tree."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple, NoReturn

from lakemill.llm.chat.syntax import (
    FILTERS,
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
)

# Whitespace control: a hyphen just inside a tag delimiter strips the adjacent whitespace outside the tag.
_OUTSIDE_TAGS = re.compile(
    r"(?P<skip>(?:\s*\{\#-|\{\#).*?(?:-\#\}\s*|\#\}))|(?P<open>\s*\{[{%]-|\{[{%])"
    r"|(?P<text>(?!\{\#).+?(?=\s*\{[{%\#]-|\{[{%\#]|\Z))",
    re.DOTALL,
)
_INSIDE_TAGS = re.compile(
    r"(?P<skip>\s+)|(?P<close>-[}%]\}\s*|[}%]\})|(?P<number>[0-9]+)|(?P<name>[A-Za-z_]\w*)"
    r"""|(?P<string>'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*")|(?P<symbol>[=!<>]=|//|[-+~%<>=|.,:()\[\]])""",
    re.DOTALL,
)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_OPERATOR_PRECEDENCE = (
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("~",),
    ("+", "-"),
    ("//", "%"),
)


class _Token(NamedTuple):
    kind: str
    text: str
    line: int


def parse(source: str) -> Block:
    """Parse template source into statements. Raise ``TemplateError`` with a line number on a syntax error."""
    return _Parser(source).block()


def _tokenize(source: str) -> Iterator[_Token]:
    pattern, position, line = _OUTSIDE_TAGS, 0, 1
    while position < len(source):
        token_match = pattern.match(source, position)
        if not token_match:
            raise TemplateError(
                f"Line {line}: cannot read {source[position : position + 20]!r}"
            )
        kind, text = token_match.lastgroup, token_match[0]
        if kind in ("open", "close"):
            pattern = _INSIDE_TAGS if kind == "open" else _OUTSIDE_TAGS
            yield _Token("symbol", text.strip().strip("-"), line)
        elif kind != "skip":
            yield _Token(kind, text, line)
        position = token_match.end()
        line = line + text.count("\n")
    yield _Token("end", "the end of the template", line)


class _Parser:
    def __init__(self, source: str):
        self._ahead = deque(_tokenize(source))

    def block(self, *end_tags: str) -> Block:
        """Parse statements until end of input or a tag in ``end_tags``, consuming only that tag's opening delimiter."""
        statements = []
        while self._ahead[0].kind != "end":
            if self._accept("{{"):
                statements.append(Output(self._expression_until("}}")))
            elif not self._accept("{%"):
                statements.append(Output(Constant(self._ahead.popleft().text)))
            elif self._ahead[0].text in end_tags:
                return tuple(statements)
            else:
                statements.append(self._statement())
        return self._fail(end_tags[-1]) if end_tags else tuple(statements)

    def _statement(self) -> Statement:
        if self._accept("if"):
            return self._if()
        if self._accept("for"):
            name = self._name()
            self._expect("in")
            return For(name, self._expression_until("%}"), self._body("endfor"))
        if self._accept("set"):
            name = self._name()
            self._expect("=")
            return Assign(name, self._expression_until("%}"))
        if self._accept("generation"):
            self._expect("%}")
            return Generation(self._body("endgeneration"))
        return self._fail("if, for, set or generation")

    def _if(self) -> If:
        test = self._expression_until("%}")
        then = self.block("elif", "else", "endif")
        end_tag = self._name()
        if end_tag == "elif":
            return If(test, then, (self._if(),))
        self._expect("%}")
        return If(test, then, self._body("endif") if end_tag == "else" else ())

    def _body(self, end_tag: str) -> Block:
        body = self.block(end_tag)
        self._expect(end_tag)
        self._expect("%}")
        return body

    def _expression_until(self, terminator: str) -> Expression:
        node = self._expression()
        self._expect(terminator)
        return node

    def _expression(self) -> Expression:
        node = self._either()
        if self._accept("if"):
            return Conditional(
                self._either(),
                node,
                self._expression() if self._accept("else") else Constant(None),
            )
        return node

    def _either(self) -> Expression:
        node = self._both()
        return Conditional(node, None, self._either()) if self._accept("or") else node

    def _both(self) -> Expression:
        node = self._negation()
        return Conditional(node, self._both(), None) if self._accept("and") else node

    def _negation(self) -> Expression:
        if self._accept("not"):
            return Call("not", (self._negation(),))
        node = self._operation(0)
        if self._accept("not"):
            self._expect("in")
            return Call("not", (Call("in", (node, self._operation(1))),))
        return node

    def _operation(self, precedence: int) -> Expression:
        if precedence == len(_OPERATOR_PRECEDENCE):
            return (
                Call("-", (Constant(0), self._operation(precedence)))
                if self._accept("-")
                else self._chain()
            )
        node = self._operation(precedence + 1)
        while symbol := self._accept(*_OPERATOR_PRECEDENCE[precedence]):
            node = Call(symbol, (node, self._operation(precedence + 1)))
        return node

    def _chain(self) -> Expression:
        node = self._atom()
        while symbol := self._accept(".", "[", "|"):
            if symbol == ".":
                node = Call("entry", (node, Constant(self._name())))
            elif symbol == "[":
                node = self._subscript(node)
            else:
                name = self._accept(*FILTERS) or self._fail("a known filter")
                node = Call(
                    name, (node, *(self._items(")") if self._accept("(") else ()))
                )
        return node

    def _subscript(self, node: Expression) -> Expression:
        start = Constant(None) if self._ahead[0].text == ":" else self._expression()
        if self._accept("]"):
            return Call("entry", (node, start))
        self._expect(":")
        return Call(
            "slice",
            (
                node,
                start,
                Constant(None) if self._accept("]") else self._expression_until("]"),
            ),
        )

    def _atom(self) -> Expression:
        if self._accept("("):
            return self._expression_until(")")
        if self._accept("["):
            return Call("list", self._items("]"))
        if self._ahead[0].kind not in ("number", "string", "name"):
            self._fail("a value")
        kind, text, _ = self._ahead.popleft()
        if kind == "number":
            return Constant(int(text))
        if kind == "string":
            return Constant(
                re.sub(
                    r"\\(.)", lambda match: _ESCAPES.get(match[1], match[1]), text[1:-1]
                )
            )
        return (
            Constant(_LITERALS[text.lower()])
            if text.lower() in _LITERALS
            else Variable(text)
        )

    def _items(self, terminator: str) -> tuple[Expression, ...]:
        items = []
        while not self._accept(terminator):
            if items:
                self._expect(",")
            items.append(self._expression())
        return tuple(items)

    def _name(self) -> str:
        return (
            self._ahead.popleft().text
            if self._ahead[0].kind == "name"
            else self._fail("a name")
        )

    def _accept(self, *candidates: str) -> str | None:
        kind, text, _ = self._ahead[0]
        return (
            self._ahead.popleft().text
            if kind in ("name", "symbol") and text in candidates
            else None
        )

    def _expect(self, text: str) -> None:
        if not self._accept(text):
            self._fail(text)

    def _fail(self, expected: str) -> NoReturn:
        _, text, line = self._ahead[0]
        raise TemplateError(f"Line {line}: expected {expected} but found {text}")
