"""Parse a chat template into an abstract syntax tree (AST) and apply constant folding.

A template is text with the following tags. A dash next to a delimiter strips the whitespace on that side:

    {{ expression }}                      {# comment #}
    {% if a %} {% elif b %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}      used once, wraps all per-turn content
    {% generation %} {% endgeneration %}            wraps the text the model is trained to generate

Expressions support strings, integers, `true` and `false`, caller-supplied constants, `FIELDS`, the operators and
filters in `OPERATIONS`, `and`, `or`, and `a if test else b`. This restricted grammar acts as the sandbox: it allows no
calls, other attributes or repetition, and types are checked at parse time. A template that parses therefore can't fail
at render time, access anything beyond the current turn, or run for long.
"""

import operator
import re
from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass

Value = str | int | bool

FIELDS = {
    "message.role": str,
    "message.content": str,
    "loop.first": bool,
    "loop.last": bool,
}
FIELDS |= {"loop.index0": int, "loop.index": int, "loop.length": int}

_COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
}
_COMPARISONS |= {">": operator.gt, ">=": operator.ge}
_TEXT_FILTERS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
}
# Maps each symbol to its implementation and its type signatures (operand types -> result type).
OPERATIONS: dict[str, tuple[Callable[..., Value], dict[tuple[type, ...], type]]] = {
    "+": (operator.add, {(str, str): str, (int, int): int}),
    "-": (operator.sub, {(int, int): int}),
    "%": (
        lambda number, divisor: number % divisor if divisor else 0,
        {(int, int): int},
    ),
    "in": (lambda substring, text: substring in text, {(str, str): bool}),
    "not": (operator.not_, {(type_,): bool for type_ in (str, int, bool)}),
    **{
        symbol: (func, {(type_, type_): bool for type_ in (str, int, bool)})
        for symbol, func in _COMPARISONS.items()
    },
    **{f"|{name}": (func, {(str,): str}) for name, func in _TEXT_FILTERS.items()},
    "|length": (len, {(str,): int}),
    "|string": (str, {(type_,): str for type_ in (str, int, bool)}),
}

_STRING = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_TAG = re.compile(
    rf"(\{{\{{(?:{_STRING}|[^'\"])*?\}}\}}|\{{%(?:{_STRING}|[^'\"])*?%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.ASCII | re.DOTALL)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox doesn't allow."""


@dataclass(frozen=True)
class Constant:
    value: Value


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Operation:
    symbol: str
    operands: tuple["Node", ...]
    kind: type


@dataclass(frozen=True)
class Choice:
    """An if/else node whose branches are either both expressions or both blocks."""

    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Output:
    text: "Node"


@dataclass(frozen=True)
class Block:
    parts: tuple["Node", ...]


@dataclass(frozen=True)
class Loop:
    body: Block


@dataclass(frozen=True)
class Generation:
    body: Block


Node = Constant | Field | Operation | Choice | Output | Block | Loop | Generation


def parse(source: str, constants: Mapping[str, Value]) -> Block:
    """Parse a template into an AST, replacing named constants with their values."""
    if invalid_names := [
        name for name, value in constants.items() if type(value) not in (str, int, bool)
    ]:
        raise TemplateError(
            f"Constants must be texts, whole numbers or truth values, unlike {invalid_names}."
        )
    try:
        return _Parser(source, {"true": True, "false": False, **constants}).block()
    except RecursionError:
        raise TemplateError("The template is nested too deeply.") from None


def fold(node: Node) -> Node:
    """Constant-fold the AST, evaluating everything that doesn't depend on the current turn.

    Concatenations are split into separate outputs, so each `Output` is either a template literal or a dynamic value.
    """
    match node:
        case Operation(symbol, operands, result_type):
            operands = tuple(map(fold, operands))
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(
                    OPERATIONS[symbol][0](*(operand.value for operand in operands))
                )
            return Operation(symbol, operands, result_type)
        case Choice(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Choice(test, fold(then), fold(otherwise))
        case Output(text):
            return _outputs(fold(text))
        case Block(parts):
            return _merge_nodes(*map(fold, parts))
        case Loop(body) | Generation(body):
            return type(node)(fold(body))
    return node


def _outputs(text: Node) -> Node:
    match text:
        case Operation("+", operands):
            return _merge_nodes(*map(_outputs, operands))
        case Choice(test, then, otherwise):
            return Choice(test, _outputs(then), _outputs(otherwise))
    return Output(text)


def _merge_nodes(*nodes: Node) -> Block:
    """Flatten nodes into one block, merging adjacent outputs that are both constant or both dynamic."""
    parts = []
    for part in (
        part
        for node in nodes
        for part in (node.parts if isinstance(node, Block) else [node])
    ):
        match parts[-1:], part:
            case _, Output(Constant("")):
                pass
            case [Output(Constant(left))], Output(Constant(right)):
                parts[-1] = Output(Constant(left + right))
            case [Output(Field() | Operation() as left)], Output(
                Field() | Operation() as right
            ):
                parts[-1] = Output(Operation("+", (left, right), str))
            case _:
                parts.append(part)
    return Block(tuple(parts))


def _kind(expression: Node) -> type:
    match expression:
        case Constant(value):
            return type(value)
        case Field(name):
            return FIELDS[name]
        case Choice(_, then):
            return _kind(then)
    return expression.kind


def _build_operation(symbol: str, *operands: Node) -> Operation:
    operand_types = tuple(map(_kind, operands))
    if symbol not in OPERATIONS or operand_types not in OPERATIONS[symbol][1]:
        raise TemplateError(
            f"There is no {symbol} for {' and '.join(type_.__name__ for type_ in operand_types)}."
        )
    return Operation(symbol, operands, OPERATIONS[symbol][1][operand_types])


def _tokens(source: str) -> deque[str | Constant]:
    """Tokenize a template. Literal text becomes a `Constant`, and each tag becomes its delimiters and inner tokens."""
    segments, tokens = _TAG.split(source), deque()
    for prev_tag, text, tag in zip(
        ["", *segments[1::2]], segments[::2], [*segments[1::2], ""]
    ):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag or a text within it is not closed in {text!r}.")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        tokens.append(Constant(text.rstrip() if tag[2:3] == "-" else text))
        if tag.startswith(("{{", "{%")):
            tokens.extend(
                [
                    tag[:2],
                    *_TOKEN.findall(tag[2:-2].removeprefix("-").removesuffix("-")),
                    tag[-2:],
                ]
            )
    return tokens


class _Parser:
    """Recursive descent parser with one method per precedence level."""

    def __init__(self, source: str, constants: Mapping[str, Value]) -> None:
        self._tokens = _tokens(source)
        self._constants = constants
        # Maps loop variable names to their `FIELDS` prefix. Empty outside the loop.
        self._scopes: dict[str, str] = {}

    def block(self, *end_tags: str) -> Block:
        """Parse statements until one of `end_tags`, leaving its keyword unconsumed, or to the end if none is given."""
        parts = []
        while self._tokens:
            if self._accept("{{"):
                value = self._closed_by("}}")
                parts.append(
                    Output(
                        value
                        if _kind(value) is str
                        else _build_operation("|string", value)
                    )
                )
            elif not self._accept("{%"):
                parts.append(Output(self._tokens.popleft()))
            elif self._tokens[0] in end_tags:
                return Block(tuple(parts))
            else:
                parts.append(self._statement())
        if end_tags:
            raise TemplateError(f"The template lacks an {end_tags[-1]}.")
        return Block(tuple(parts))

    def _statement(self) -> Node:
        if self._accept("if"):
            return self._branches()
        if self._accept("generation"):
            return Generation(self._body("endgeneration"))
        if self._scopes or not self._accept("for"):
            raise TemplateError(f"A tag can't start with {self._tokens[0]} here.")
        self._scopes = {self._next(): "message", "loop": "loop"}
        self._expect("in", "messages")
        body, self._scopes = self._body("endfor"), {}
        return Loop(body)

    def _branches(self) -> Choice:
        test = self._closed_by("%}")
        then = self.block("elif", "else", "endif")
        if self._accept("elif"):
            return Choice(test, then, self._branches())
        if self._accept("else"):
            return Choice(test, then, self._body("endif"))
        self._expect("endif", "%}")
        return Choice(test, then, Block(()))

    def _body(self, end_tag: str) -> Block:
        self._expect("%}")
        body = self.block(end_tag)
        self._expect(end_tag, "%}")
        return body

    def _closed_by(self, token: str) -> Node:
        value = self._expression()
        self._expect(token)
        return value

    def _expression(self) -> Node:
        value = self._either()
        if not self._accept("if"):
            return value
        test = self._closed_by("else")
        otherwise = self._expression()
        if _kind(value) is not _kind(otherwise):
            raise TemplateError("Both sides of if and else must be of one type.")
        return Choice(test, value, otherwise)

    def _either(self) -> Node:
        value = self._both()
        return (
            Choice(value, Constant(True), _to_bool(self._either()))
            if self._accept("or")
            else value
        )

    def _both(self) -> Node:
        value = self._comparison()
        return (
            Choice(value, _to_bool(self._both()), Constant(False))
            if self._accept("and")
            else value
        )

    def _comparison(self) -> Node:
        if self._accept("not"):
            return _build_operation("not", self._comparison())
        value = self._sum()
        return (
            _build_operation(symbol, value, self._sum())
            if (symbol := self._accept("in", *_COMPARISONS))
            else value
        )

    def _sum(self) -> Node:
        return self._chain(lambda: self._chain(self._filtered, "%"), "+", "-")

    def _chain(self, parse_operand: Callable[[], Node], *symbols: str) -> Node:
        value = parse_operand()
        while symbol := self._accept(*symbols):
            value = _build_operation(symbol, value, parse_operand())
        return value

    def _filtered(self) -> Node:
        value = self._atom()
        while self._accept("|"):
            value = _build_operation(f"|{self._next()}", value)
        return value

    def _atom(self) -> Node:
        token = self._next()
        if token == "(":
            return self._closed_by(")")
        if token.isdecimal():
            return Constant(int(token))
        if token[0] in "'\"":
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda match: _ESCAPES.get(match[1], match[1]),
                    token[1:-1],
                )
            )
        if token in self._scopes and (accessor := self._accept(".", "[")):
            token = f"{self._scopes[token]}.{self._next().strip("'\"")}"
            self._expect(*["]"] * (accessor == "["))
            if token in FIELDS:
                return Field(token)
        if token not in self._constants:
            raise TemplateError(f"The template can't use {token} here.")
        return Constant(self._constants[token])

    def _next(self) -> str:
        if self._tokens[0] in ("}}", "%}"):
            raise TemplateError("A tag ends too early.")
        return self._tokens.popleft()

    def _accept(self, *tokens: str) -> str | None:
        return self._tokens.popleft() if self._tokens[0] in tokens else None

    def _expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self._accept(token):
                raise TemplateError(f"Expected {token}, but found {self._tokens[0]}.")


def _to_bool(value: Node) -> Node:
    return (
        value
        if _kind(value) is bool
        else Choice(value, Constant(True), Constant(False))
    )
