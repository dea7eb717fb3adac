"""Compile a chat template once into Python closures, with constant folding."""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, groupby

from trackside.llm.template_syntax import Node, TemplateError, parse

Scope = dict[str, object]
_EVALUATION_ERRORS = (TypeError, ValueError, ZeroDivisionError)


@dataclass(frozen=True)
class Stretch:
    """A contiguous chunk of messages that acts as a proxy for a conversation too long for one task.

    A loop over it visits only ``messages``, indexed from ``offset``. Template output before the
    loop is emitted only for the first chunk, and output after the loop only for the last.
    ``others`` holds the messages outside the chunk that can still be looked up, keyed by index.
    """

    messages: Sequence[dict]
    offset: int
    total: int
    others: Mapping[int, dict] = field(default_factory=dict)

    def __len__(self) -> int:
        return self.total

    def __getitem__(self, places: slice) -> "Stretch":
        start, stop, _ = places.indices(self.total)
        messages = self.messages[
            max(start - self.offset, 0) : max(stop - self.offset, 0)
        ]
        available = {**self.others, **dict(enumerate(self.messages, self.offset))}
        others = {
            i - start: message for i, message in available.items() if start <= i < stop
        }
        return Stretch(
            messages, max(self.offset - start, 0), max(stop - start, 0), others
        )

    def __iter__(self) -> Iterator[dict]:
        raise TemplateError("Only a loop can go through a conversation this long.")

    def at(self, index: int) -> dict | None:
        """Return the message at ``index`` in the full conversation, or None if out of bounds."""
        if 0 <= index - self.offset < len(self.messages):
            return self.messages[index - self.offset]
        if 0 <= index < self.total and index not in self.others:
            raise TemplateError(
                f"Message {index} is out of reach in a conversation this long."
            )
        return self.others.get(index)


@dataclass
class _Output:
    is_open: bool = True
    has_ending: bool = True
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)
    n_stretch_loops: int = 0


class Template:
    """A compiled template. ``constants`` are folded into it, and ``filters`` must be pure."""

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        functions = _FUNCTIONS | {
            f"|{name}": func for name, func in (filters or {}).items()
        }
        tree = parse(source)
        self._constants = dict(constants or {})
        used = {node.value for node in _walk(tree) if node.kind == "apply"}
        if unknown := used - functions.keys() - _SHORT_CIRCUIT_OPERATORS.keys():
            raise TemplateError(
                f"Not available in templates: {', '.join(sorted(unknown))}"
            )
        self.tree = _fold_constants(tree, dict(self._constants), functions)
        self._run = _statement(self.tree, functions)

    def render(
        self, messages: Sequence[dict] | Stretch
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and each ``generation`` block's (start, end) in code points."""
        output = _Output()
        if is_chunked := isinstance(messages, Stretch):
            output.is_open = messages.offset == 0
            output.has_ending = (
                messages.offset + len(messages.messages) == messages.total
            )
        try:
            self._run({**self._constants, "messages": messages}, output)
        except _EVALUATION_ERRORS as error:
            raise TemplateError(str(error)) from error
        if is_chunked and output.n_stretch_loops != 1:
            raise TemplateError(
                "A conversation this long needs a template with one message loop."
            )
        return "".join(output.pieces), output.spans


def _to_text(value: object) -> str:
    if not isinstance(value, (str, int, type(None))):
        raise TemplateError("Only text and numbers can be written.")
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    """Look up a key or index, returning None if it is missing.

    This is the only member access available to templates. It never reads Python attributes.
    """
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, Stretch) and isinstance(key, int):
        return container.at(key + len(container) * (key < 0))
    if isinstance(container, (str, list, tuple)) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    return None


def _raise_template_error(reason: str) -> None:
    raise TemplateError(reason)


_FUNCTIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "[]": _get_item,
    "[:]": lambda items, start, stop: items[start:stop],
    "[,]": lambda *items: list(items),
    "is none": lambda value: value is None,
    "is defined": lambda value: value is not None,
    "is string": lambda value: isinstance(value, str),
    "|default": lambda value, fallback="": fallback if value is None else value,
    "|join": lambda items, separator="": _to_text(separator).join(map(_to_text, items)),
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|upper": lambda value: _to_text(value).upper(),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|trim": lambda value: _to_text(value).strip(),
    "|replace": lambda value, old, new: _to_text(value).replace(old, new),
    "raise_exception()": _raise_template_error,
}
# These operators evaluate their operands lazily.
_SHORT_CIRCUIT_OPERATORS = {
    "and": lambda left, right: lambda scope: left(scope) and right(scope),
    "or": lambda left, right: lambda scope: left(scope) or right(scope),
    "if": lambda test, then, orelse: lambda scope: (
        then(scope) if test(scope) else orelse(scope)
    ),
}


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for child in node.parts:
        yield from _walk(child)


def _fold_constants(
    node: Node, constants: Scope, functions: Mapping[str, Callable]
) -> Node:
    """Return the constant-folded node, updating ``constants`` in place for each ``set``."""
    kind, value, children = node
    if kind == "name":
        return Node("constant", constants[value]) if value in constants else node
    if kind in ("if", "for"):
        head = _fold_constants(children[0], constants, functions)
        if kind == "if" and head.kind == "constant":
            return _fold_constants(
                children[1 if head.value else 2], constants, functions
            )
        for descendant in _walk(node):
            if descendant.kind in ("set", "for"):
                constants.pop(descendant.value, None)
        bodies = [
            _fold_constants(body, dict(constants), functions) for body in children[1:]
        ]
        return Node(kind, value, (head, *bodies))
    children = tuple(_fold_constants(child, constants, functions) for child in children)
    if kind == "apply":
        return _fold_call(value, children, functions)
    if kind == "set" and children[0].kind == "constant":
        constants[value] = children[0].value
    elif kind == "set":
        constants.pop(value, None)
    return Node(
        kind, value, _merge_statements(children) if kind == "block" else children
    )


def _fold_call(
    name: str, operands: tuple[Node, ...], functions: Mapping[str, Callable]
) -> Node:
    if name in _SHORT_CIRCUIT_OPERATORS and operands[0].kind == "constant":
        if_true, if_false = {"and": (1, 0), "or": (0, 1), "if": (1, 2)}[name]
        return operands[if_true if operands[0].value else if_false]
    call = Node("apply", name, operands)
    if any(operand.kind != "constant" for operand in operands):
        return call
    try:
        return Node(
            "constant", functions[name](*(operand.value for operand in operands))
        )
    except _EVALUATION_ERRORS:
        # Defer the error to render time, since the call may be in a branch that is never taken.
        return call


def _merge_statements(statements: tuple[Node, ...]) -> tuple[Node, ...]:
    """Flatten nested blocks and merge adjacent literal writes."""
    flattened = (stmt.parts if stmt.kind == "block" else [stmt] for stmt in statements)
    merged = []
    for is_literal, group in groupby(chain.from_iterable(flattened), _is_literal):
        if not is_literal:
            merged += group
        elif text := "".join(_to_text(write.parts[0].value) for write in group):
            merged.append(Node("write", None, (Node("constant", text),)))
    return tuple(merged)


def _is_literal(statement: Node) -> bool:
    match statement:
        case Node("write", _, (Node("constant", str() | int() | None),)):
            return True
    return False


def _expression(
    node: Node, functions: Mapping[str, Callable]
) -> Callable[[Scope], object]:
    kind, value, children = node
    if kind == "constant":
        return lambda scope: value
    if kind == "name":
        return lambda scope: scope.get(value)
    operands = [_expression(child, functions) for child in children]
    if value in _SHORT_CIRCUIT_OPERATORS:
        return _SHORT_CIRCUIT_OPERATORS[value](*operands)
    function = functions[value]
    if len(operands) == 2:
        left, right = operands
        return lambda scope: function(left(scope), right(scope))
    return lambda scope: function(*[operand(scope) for operand in operands])


def _statement(
    node: Node, functions: Mapping[str, Callable]
) -> Callable[[Scope, _Output], None]:
    children = [
        (_statement if child.kind in _STATEMENT_COMPILERS else _expression)(
            child, functions
        )
        for child in node.parts
    ]
    return _STATEMENT_COMPILERS[node.kind](
        *([] if node.value is None else [node.value]), *children
    )


def _compile_block(*statements):
    def run(scope: Scope, output: _Output) -> None:
        for statement in statements:
            statement(scope, output)

    return run


def _compile_write(value):
    def run(scope: Scope, output: _Output) -> None:
        text = _to_text(value(scope))
        if output.is_open:
            output.pieces.append(text)
            output.length += len(text)

    return run


def _compile_if(test, then, orelse):
    return lambda scope, output: (then if test(scope) else orelse)(scope, output)


def _compile_set(name: str, value):
    return lambda scope, output: scope.update({name: value(scope)})


def _compile_generation(body):
    def run(scope: Scope, output: _Output) -> None:
        start, n_spans = output.length, len(output.spans)
        body(scope, output)
        output.spans[n_spans:] = (
            [(start, output.length)] if output.length > start else []
        )

    return run


def _compile_for(name: str, source, body):
    def run(scope: Scope, output: _Output) -> None:
        items = [] if (value := source(scope)) is None else value
        chunk = (
            items if isinstance(items, Stretch) else Stretch(list(items), 0, len(items))
        )
        output.is_open |= chunk is items
        for index, item in enumerate(chunk.messages, chunk.offset):
            loop = {
                "index": index + 1,
                "index0": index,
                "first": index == 0,
                "last": index == chunk.total - 1,
                "length": chunk.total,
                "previtem": chunk.at(index - 1),
                "nextitem": chunk.at(index + 1),
            }
            body({**scope, name: item, "loop": loop}, output)
        if chunk is items:
            output.n_stretch_loops += 1
            output.is_open = output.has_ending

    return run


_STATEMENT_COMPILERS = {
    "block": _compile_block,
    "write": _compile_write,
    "if": _compile_if,
    "set": _compile_set,
    "generation": _compile_generation,
    "for": _compile_for,
}
