"""A small template language for conversations, compiled to Python closures.

``{{ value }}`` writes a value, ``{% if %}``, ``{% elif %}``, ``{% else %}``,
``{% endif %}``, ``{% for x in list %}``, ``{% endfor %}`` steer, and
``{% generation %}`` ... ``{% endgeneration %}`` marks what a model learns to
write. Values are names with dots, strings, whole numbers, ``true``,
``false``, ``none``, joined by ``+ == != and or not`` and ``| escape``. There
are no calls and no access to Python objects, so a template from elsewhere can
do nothing but render.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

Piece = tuple[str, bool]  # text, and whether the model learns to write it
Scope = dict[str, object]

_PART = re.compile(r"(\{%.*?%\}|\{\{.*?\}\})", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z_][\w.]*)|(==|!=|[+|()]))""")


class Node(NamedTuple):
    """A node of the syntax tree. ``kind`` is text, write, if, for or generation
    for statements, and constant, name, or an operator for values."""
    kind: str
    value: object = None
    parts: tuple = ()


class TemplateError(ValueError):
    """The template's text is not valid."""


class _Values:
    """Parses the inside of a tag."""

    def __init__(self, text: str) -> None:
        self.tokens, at = [], 0
        text = text.strip()
        while at < len(text):
            found = _TOKEN.match(text, at)
            if not found:
                raise TemplateError(f"unexpected {text[at:at + 20]!r}")
            self.tokens.append(found.group().strip())
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and (not wanted or self.tokens[0] in wanted):
            return self.tokens.pop(0)
        return None

    def whole(self) -> Node:
        value = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return value

    def either(self) -> Node:
        value = self.both()
        while self.take("or"):
            value = Node("or", None, (value, self.both()))
        return value

    def both(self) -> Node:
        value = self.negated()
        while self.take("and"):
            value = Node("and", None, (value, self.negated()))
        return value

    def negated(self) -> Node:
        if self.take("not"):
            return Node("not", None, (self.negated(),))
        value = self.joined()
        if sign := self.take("==", "!="):
            value = Node(sign, None, (value, self.joined()))
        return value

    def joined(self) -> Node:
        value = self.single()
        while self.take("+"):
            value = Node("+", None, (value, self.single()))
        return value

    def single(self) -> Node:
        token = self.take()
        if token is None or token in ("==", "!=", "+", "|", ")"):
            raise TemplateError("a value is missing")
        if token == "(":
            value = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
        elif token[0] in "'\"":
            value = Node("constant", token[1:-1])
        elif token.isdigit():
            value = Node("constant", int(token))
        elif token in ("true", "false", "none"):
            value = Node("constant", {"true": True, "false": False, "none": None}[token])
        else:
            value = Node("name", tuple(token.split(".")))
        while self.take("|"):
            if not self.take("escape"):
                raise TemplateError("the only filter is escape")
            value = Node("escape", None, (value,))
        return value


def parse(template: str) -> tuple[Node, ...]:
    """The syntax tree of a template."""
    parts = _PART.split(template)[::-1]

    def block(*ends: str) -> tuple[tuple[Node, ...], str]:
        nodes = []
        while parts:
            part = parts.pop()
            if part.startswith("{{"):
                nodes.append(Node("write", None, (_Values(part[2:-2]).whole(),)))
            elif not part.startswith("{%"):
                nodes.append(Node("text", part))
            else:
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return tuple(nodes), word + " " + rest
                nodes.append(statement(word, rest))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(nodes), ""

    def choice(test: str) -> Node:
        then, end = block("elif", "else", "endif")
        word, _, rest = end.partition(" ")
        otherwise = (choice(rest),) if word == "elif" else block("endif")[0] if word == "else" else ()
        return Node("if", _Values(test).whole(), (then, otherwise))

    def statement(word: str, rest: str) -> Node:
        if word == "if":
            return choice(rest)
        if word == "generation":
            return Node("generation", None, block("endgeneration")[0])
        if word == "for" and (found := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest)):
            return Node("for", (found[1], _Values(found[2]).whole()), block("endfor")[0])
        raise TemplateError(f"unexpected {word!r}")

    return block()[0]


class Template:
    """A compiled template. ``controls`` are the strings that mark structure in
    its output; ``escape`` keeps them from standing in a text."""

    def __init__(self, template: str, controls: Iterable[str]) -> None:
        marks = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
        self._controls = re.compile(marks or r"(?!)")
        self.tree = self._folded(parse(template))
        self._run = self._body(self.tree)

    def escape(self, text: str) -> str:
        """Doubles backslashes and puts one behind the first character of each control string."""
        return self._controls.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, **scope: object) -> Iterator[Piece]:
        """The output in pieces, as soon as each is known: a list in ``scope`` may be any iterator."""
        return self._run(scope, False)

    def _value(self, node: Node) -> Callable[[Scope], object]:
        kind, value = node.kind, node.value
        if kind == "constant":
            return lambda scope: value
        if kind == "name":
            first, *rest = value

            def look_up(scope: Scope) -> object:
                found = scope.get(first)
                for name in rest:
                    found = found.get(name) if isinstance(found, dict) else None
                return found

            return look_up
        a, b = [*map(self._value, node.parts), None][:2]
        return {
            "or": lambda scope: a(scope) or b(scope), "and": lambda scope: a(scope) and b(scope),
            "not": lambda scope: not a(scope), "==": lambda scope: a(scope) == b(scope),
            "!=": lambda scope: a(scope) != b(scope), "+": lambda scope: _text(a(scope)) + _text(b(scope)),
            "escape": lambda scope: self.escape(_text(a(scope))),
        }[kind]

    def _fold_value(self, node: Node) -> Node:
        if node.kind in ("constant", "name"):
            return node
        node = node._replace(parts=tuple(map(self._fold_value, node.parts)))
        return Node("constant", self._value(node)({})) if all(p.kind == "constant" for p in node.parts) else node

    def _folded(self, nodes: Iterable[Node]) -> tuple[Node, ...]:
        """The tree with constant values worked out, dead branches gone and neighbouring texts joined."""
        out: list[Node] = []
        for node in nodes:
            new: tuple[Node, ...] = (node,)
            if node.kind == "write":
                value = self._fold_value(node.parts[0])
                new = (Node("text", _text(value.value)) if value.kind == "constant" else Node("write", None, (value,)),)
            elif node.kind == "if":
                test, branches = self._fold_value(node.value), tuple(map(self._folded, node.parts))
                new = branches[not test.value] if test.kind == "constant" else (Node("if", test, branches),)
            elif node.kind in ("for", "generation"):
                new = (node._replace(parts=self._folded(node.parts)),)
            for n in new:
                if n.kind == "text" and out and out[-1].kind == "text":
                    out[-1] = Node("text", out[-1].value + n.value)
                elif n != Node("text", ""):
                    out.append(n)
        return tuple(out)

    def _body(self, nodes: tuple[Node, ...]) -> Callable[[Scope, bool], Iterator[Piece]]:
        steps = [self._step(node) for node in nodes]

        def run(scope: Scope, learnt: bool) -> Iterator[Piece]:
            for step in steps:
                yield from step(scope, learnt)

        return run

    def _step(self, node: Node) -> Callable[[Scope, bool], Iterable[Piece]]:
        if node.kind == "text":
            return lambda scope, learnt: ((node.value, learnt),)
        if node.kind == "write":
            value = self._value(node.parts[0])
            return lambda scope, learnt: ((_text(value(scope)), learnt),)
        if node.kind == "if":
            test, (then, otherwise) = self._value(node.value), map(self._body, node.parts)
            return lambda scope, learnt: (then if test(scope) else otherwise)(scope, learnt)
        body = self._body(node.parts)
        if node.kind == "generation":
            return lambda scope, learnt: body(scope, True)
        name, items = node.value[0], self._value(node.value[1])

        def loop(scope: Scope, learnt: bool) -> Iterator[Piece]:
            for item in items(scope) or ():
                yield from body({**scope, name: item}, learnt)

        return loop


def _text(value: object) -> str:
    return "" if value is None else str(value)
