"""Parse the chat template language, a sandboxed subset of Jinja, into a syntax tree.

``{{ value }}`` outputs a value, ``{# ... #}`` is a comment, and a ``-`` inside a delimiter strips
adjacent whitespace. The statements are ``if``/``elif``/``else``, ``for``, ``set`` and
``generation``, which marks the text a model is trained to generate. There are no attributes,
methods or imports: dot notation is only a key lookup, and filters and functions come from an
allowlist. A template can therefore access only its messages and constants, but its execution time
and memory usage are not limited.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

_TAG = re.compile(
    r"""\{\#(?P<trims>-?).*?(?P<also>-?)\#\}
      | \{(?P<kind>[{%])(?P<left>-?)
        (?P<code>(?:[^'"]|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")*?)
        (?P<right>-?)(?P<end>[}%])\}""",
    re.DOTALL | re.VERBOSE,
)
_TOKEN = re.compile(
    r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|\w+|[=!<>]=|\S""", re.DOTALL | re.ASCII
)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_KEYWORD_LITERALS = {
    "true": True,
    "false": False,
    "none": None,
    "True": True,
    "False": False,
    "None": None,
}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = [
    ["or"],
    ["and"],
    ["==", "!=", "<", "<=", ">", ">=", "in"],
    ["+", "-"],
    ["~"],
    ["%"],
]
_COMPARISON_LEVEL = 2


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox, or rejects a conversation."""


class Node(NamedTuple):
    """A syntax tree node. ``value`` holds its constant, name or operator.

    Expressions are ``constant``, ``name`` and ``apply``. Statements are ``block``, ``write``,
    ``if`` (test, then, else), ``for`` (items, body), ``set`` and ``generation``.
    """

    kind: str
    value: object = None
    parts: tuple["Node", ...] = ()


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    try:
        return _Parser(source).block()
    except RecursionError:
        raise TemplateError("The template is nested too deeply.") from None


def _make_apply_node(operator: str, *operands: Node) -> Node:
    return Node("apply", operator, operands)


def _pieces(source: str) -> Iterator[str | Node]:
    """Tokenize a template, yielding nodes for literal text and string tokens for tags."""
    position, trim_next = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if unclosed_tag := re.search(r"\{[{%#]", text):
            raise TemplateError(
                f"A tag is not closed: {text[unclosed_tag.start() :][:40]!r}"
            )
        text = text.lstrip() if trim_next else text
        text = text.rstrip() if tag and (tag["left"] or tag["trims"]) else text
        yield Node("write", None, (Node("constant", text),))
        if tag:
            position = tag.end()
            trim_next = tag["right"] or tag["also"]
            if tag["kind"]:
                yield from [
                    "{" + tag["kind"],
                    *_TOKEN.findall(tag["code"]),
                    tag["end"] + "}",
                ]


class _Parser:
    def __init__(self, source: str):
        self._ahead = deque(_pieces(source))

    def block(self, *end_tokens: str) -> Node:
        """Parse statements until end of input or one of ``end_tokens``, which is not consumed."""
        children = []
        while self._ahead:
            if isinstance(self._ahead[0], Node):
                children.append(self._ahead.popleft())
            elif self._take("{{"):
                children.append(Node("write", None, (self._closed_by("}}"),)))
            elif self._expect("{%") and self._ahead[0] in end_tokens:
                return Node("block", None, tuple(children))
            else:
                children.append(
                    self._statement(self._expect("if", "for", "set", "generation"))
                )
        if end_tokens:
            raise TemplateError(f"The template ends before {end_tokens[-1]}.")
        return Node("block", None, tuple(children))

    def _statement(self, kind: str) -> Node:
        if kind == "if":
            return self._branches()
        name = None if kind == "generation" else self._name()
        self._expect({"set": "=", "for": "in", "generation": "%}"}[kind])
        children = () if kind == "generation" else (self._closed_by("%}"),)
        return Node(
            kind,
            name,
            children if kind == "set" else (*children, self._body(f"end{kind}")),
        )

    def _branches(self) -> Node:
        test = self._closed_by("%}")
        body = self.block("elif", "else", "endif")
        if self._take("elif"):
            return Node("if", None, (test, body, self._branches()))
        has_else = self._expect("else", "endif") == "else"
        self._expect("%}")
        return Node(
            "if", None, (test, body, self._body("endif") if has_else else Node("block"))
        )

    def _body(self, end_token: str) -> Node:
        body = self.block(end_token)
        self._expect(end_token)
        self._expect("%}")
        return body

    def _closed_by(self, end_token: str) -> Node:
        value = self._expression()
        self._expect(end_token)
        return value

    def _expression(self) -> Node:
        value = self._binary(0)
        if not self._take("if"):
            return value
        test = self._binary(0)
        orelse = self._expression() if self._take("else") else Node("constant")
        return _make_apply_node("if", test, value, orelse)

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._with_suffixes(self._atom())
        if level == _COMPARISON_LEVEL and self._take("not"):
            return _make_apply_node("not", self._binary(level))
        value = self._binary(level + 1)
        while operator := self._take(*_PRECEDENCE_LEVELS[level]):
            value = _make_apply_node(operator, value, self._binary(level + 1))
        if level == _COMPARISON_LEVEL and self._take("not"):
            return _make_apply_node(
                "not",
                _make_apply_node(self._expect("in"), value, self._binary(level + 1)),
            )
        return value

    def _with_suffixes(self, value: Node) -> Node:
        while suffix := self._take(".", "[", "|", "is"):
            if suffix == ".":
                value = _make_apply_node("[]", value, Node("constant", self._name()))
            elif suffix == "[":
                value = self._subscript(value)
            elif suffix == "|":
                name = self._name()
                value = _make_apply_node(
                    f"|{name}", value, *(self._list(")") if self._take("(") else ())
                )
            elif self._take("not"):
                value = _make_apply_node(
                    "not", _make_apply_node(f"is {self._name()}", value)
                )
            else:
                value = _make_apply_node(f"is {self._name()}", value)
        return value

    def _subscript(self, value: Node) -> Node:
        start = Node("constant") if self._ahead[0] == ":" else self._expression()
        if self._expect(":", "]") == "]":
            return _make_apply_node("[]", value, start)
        stop = Node("constant") if self._take("]") else self._closed_by("]")
        return _make_apply_node("[:]", value, start, stop)

    def _atom(self) -> Node:
        if self._take("("):
            return self._closed_by(")")
        if self._take("["):
            return _make_apply_node("[,]", *self._list("]"))
        if self._take("-"):
            return _make_apply_node(
                "-", Node("constant", 0), self._with_suffixes(self._atom())
            )
        if self._ahead[0][0] in "'\"":
            literal = self._ahead.popleft()[1:-1]
            return Node(
                "constant",
                re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), literal),
            )
        if self._ahead[0].isdecimal():
            return Node("constant", int(self._ahead.popleft()))
        name = self._name()
        if self._take("("):
            return _make_apply_node(f"{name}()", *self._list(")"))
        return (
            Node("constant", _KEYWORD_LITERALS[name])
            if name in _KEYWORD_LITERALS
            else Node("name", name)
        )

    def _list(self, end_token: str) -> list[Node]:
        items = []
        while not self._take(end_token):
            items.append(self._expression())
            if self._ahead[0] != end_token:
                self._expect(",")
        return items

    def _name(self) -> str:
        if not self._ahead[0].isidentifier():
            raise TemplateError(f"Expected a name but found {self._ahead[0]!r}.")
        return self._ahead.popleft()

    def _take(self, *tokens: str) -> str | None:
        return self._ahead.popleft() if self._ahead[0] in tokens else None

    def _expect(self, *tokens: str) -> str:
        if not (token := self._take(*tokens)):
            raise TemplateError(
                f"Expected {' or '.join(tokens)} but found {self._ahead[0]!r}."
            )
        return token
