"""A small sandboxed template language, compiled to Python closures.

Templates consist of text, ``{{ expression }}`` and the statements ``{% for x in
xs %}``, ``{% if %}``, ``{% elif %}``, ``{% else %}``, ``{% generation %}`` and
their ``end`` forms. Expressions are string literals, names, fields (``turn.role``),
``+``, ``==``, ``!=``, ``not``, ``and``, ``or``, brackets and filters (``text |
escape``). A template reads only the values it is given: there are no calls,
attributes of Python objects or imports.

Compiling parses the source into a syntax tree, folds what is constant (joins of
literals, decided conditions, neighbouring text) and returns one closure, which
yields the text and tells what lies between generation markers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Value = Callable[[dict], object]
Render = Callable[[dict], Iterator[tuple[str, bool]]]
_PART = re.compile(r"\{\{-?\s*(.*?)\s*-?\}\}|\{%-?\s*(.*?)\s*-?%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\w+)|(==|!=|[+|.()]))""", re.S)
_BREAKS = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """The template isn't well formed."""


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operation on values: a field, a filter or an operator."""

    function: Callable
    parts: tuple


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class Loop:
    name: str
    over: object
    body: tuple


@dataclass(frozen=True)
class Branch:
    test: object
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _field(name: str) -> Callable:
    return lambda value: value.get(name) if isinstance(value, dict) else None


def _join(a: object, b: object) -> str:
    return ("" if a is None else str(a)) + ("" if b is None else str(b))


class _Expression:
    """Recursive descent over one expression, folding constants as it goes."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.source, self.filters, self.tokens, at = source, filters, [], 0
        while source[at:].strip():
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"unexpected {source[at:]!r} in {source!r}")
            self.tokens.append(m.group(0).strip())
            at = m.end()
        self.at = 0

    def parse(self) -> object:
        found = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at]!r} in {self.source!r}")
        return found

    def take(self, *words: str) -> str | None:
        if self.at < len(self.tokens) and (not words or self.tokens[self.at] in words):
            self.at += 1
            return self.tokens[self.at - 1]
        return None

    @staticmethod
    def fold(function: Callable, *parts: object) -> object:
        if all(isinstance(p, Const) for p in parts):
            return Const(function(*(p.value for p in parts)))
        return Apply(function, parts)

    def either(self) -> object:
        left = self.both()
        while self.take("or"):
            left = self.fold(lambda a, b: a or b, left, self.both())
        return left

    def both(self) -> object:
        left = self.negated()
        while self.take("and"):
            left = self.fold(lambda a, b: a and b, left, self.negated())
        return left

    def negated(self) -> object:
        if self.take("not"):
            return self.fold(lambda a: not a, self.negated())
        left = self.joined()
        if sign := self.take("==", "!="):
            return self.fold((lambda a, b: a == b) if sign == "==" else (lambda a, b: a != b), left, self.joined())
        return left

    def joined(self) -> object:
        left = self.filtered()
        while self.take("+"):
            left = self.fold(_join, left, self.filtered())
        return left

    def filtered(self) -> object:
        value = self.atom()
        while sign := self.take(".", "|"):
            name = self.take() or ""
            if sign == "|" and name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            value = self.fold(_field(name) if sign == "." else self.filters[name], value)
        return value

    def atom(self) -> object:
        token = self.take()
        if token == "(":
            inner = self.either()
            if not self.take(")"):
                raise TemplateError(f"no closing bracket in {self.source!r}")
            return inner
        if token and token[0] in "\"'":
            return Const(re.sub(r"\\(.)", lambda m: _BREAKS.get(m[1], m[1]), token[1:-1], flags=re.S))
        if token and re.fullmatch(r"\w+", token) and token not in ("and", "or", "not"):
            return Const({"true": True, "false": False}[token]) if token in ("true", "false") else Name(token)
        raise TemplateError(f"value expected in {self.source!r}")


def parse(source: str, filters: dict[str, Callable]) -> tuple:
    """The template's syntax tree, constants folded."""
    parts, at = [], 0
    for m in _PART.finditer(source):
        parts += [("text", source[at:m.start()]), ("value", m[1]) if m[1] is not None else ("statement", m[2])]
        at = m.end()
    parts.append(("text", source[at:]))
    expression = lambda text: _Expression(text, filters).parse()

    def body(i: int, until: tuple[str, ...]) -> tuple[list, int]:
        nodes: list = []
        while i < len(parts):
            kind, content = parts[i]
            word, _, rest = content.partition(" ") if kind == "statement" else ("", "", "")
            i += 1
            if kind == "statement" and word in until:
                return nodes, i - 1
            if kind != "statement":
                node = Output(Const(content) if kind == "text" else expression(content))
                text = isinstance(node.value, Const)
                if text and nodes and isinstance(nodes[-1], Output) and isinstance(nodes[-1].value, Const):
                    node = Output(Const(_join(nodes.pop().value.value, node.value.value)))
                if not text or node.value.value not in ("", None):
                    nodes.append(node)
            elif word == "for" and (m := re.fullmatch(r"(\w+) in (.*)", rest, re.S)):
                inner, i = body(i, ("endfor",))
                nodes.append(Loop(m[1], expression(m[2]), tuple(inner)))
                i += 1
            elif word == "generation":
                inner, i = body(i, ("endgeneration",))
                nodes.append(Generation(tuple(inner)))
                i += 1
            elif word == "if":
                branch, i = branches(i, rest)
                nodes += branch
            else:
                raise TemplateError(f"unexpected statement {content!r}")
        if until:
            raise TemplateError(f"no {until[-1]!r}")
        return nodes, i

    def branches(i: int, condition: str) -> tuple[list, int]:
        test = expression(condition)
        then, i = body(i, ("elif", "else", "endif"))
        word, _, rest = parts[i][1].partition(" ")
        other: list = []
        if word == "elif":
            other, i = branches(i + 1, rest)
        elif word == "else":
            other, i = body(i + 1, ("endif",))
            i += 1
        else:
            i += 1
        if isinstance(test, Const):
            return (then if test.value else other), i
        return [Branch(test, tuple(then), tuple(other))], i

    return tuple(body(0, ())[0])


def _value(node: object) -> Value:
    if isinstance(node, Const):
        return lambda values, value=node.value: value
    if isinstance(node, Name):
        return lambda values, name=node.name: values.get(name)
    parts = [_value(p) for p in node.parts]
    if len(parts) == 1:
        return lambda values, f=node.function, a=parts[0]: f(a(values))
    return lambda values, f=node.function, a=parts[0], b=parts[1]: f(a(values), b(values))


def _closure(nodes: tuple, generated: bool) -> Render:
    steps: list[Render] = []
    for node in nodes:
        if isinstance(node, Output):
            def step(values, value=_value(node.value)):
                text = value(values)
                yield "" if text is None else str(text), generated
        elif isinstance(node, Generation):
            step = _closure(node.body, True)
        elif isinstance(node, Branch):
            def step(values, test=_value(node.test), then=_closure(node.then, generated),
                     other=_closure(node.other, generated)):
                return (then if test(values) else other)(values)
        else:
            def step(values, name=node.name, over=_value(node.over), body=_closure(node.body, generated)):
                for item in over(values) or ():
                    yield from body({**values, name: item})
        steps.append(step)

    def run(values: dict) -> Iterator[tuple[str, bool]]:
        for step in steps:
            yield from step(values)

    return run


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Render:
    """A function of the values that renders the template.

    It yields each bit of text in order, and whether it lies in a generation
    block. Loops take any iterable one item at a time, so a rendering needs no
    more memory than its longest item.
    """
    return _closure(parse(source, filters or {}), False)
