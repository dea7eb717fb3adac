"""A chat format whose turns round-trip losslessly, regardless of their content."""

import re
from collections.abc import Iterator

from trackside.errors import BadDataError
from trackside.llm.template_compiler import Template

BOS, EOS = "<s>", "</s>"
# Opening and closing markers for the standard roles. Custom role names are written between markers.
TURN_MARKERS = {
    "system": ["[SYS]", "[/SYS]"],
    "user": ["[INST]", "[/INST]"],
    "assistant": ["[ANSWER]", EOS],
}
CUSTOM_ROLE_MARKERS = ["[ROLE]", "[SAYS]", "[/ROLE]"]
CONTROL_STRINGS = [
    BOS,
    *(marker for markers in TURN_MARKERS.values() for marker in markers),
    *CUSTOM_ROLE_MARKERS,
]

TEMPLATE_SOURCE = """
{{- bos }}
{%- for message in messages %}
    {%- set text = message.content | escape %}
    {%- if message.role == 'assistant' %}
        {{- marks.assistant[0] }}
        {%- generation %}{{ text }}{{ marks.assistant[1] if learn_to_stop }}{% endgeneration %}
        {{- marks.assistant[1] if not learn_to_stop }}
    {%- elif message.role in marks %}
        {{- marks[message.role][0] ~ text ~ marks[message.role][1] }}
    {%- else %}
        {{- other[0] ~ message.role | escape ~ other[1] ~ text ~ other[2] }}
    {%- endif %}
{%- endfor %}
{{- marks.assistant[0] if add_generation_prompt -}}
"""

_CONTROL = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_NEEDS_ESCAPE = re.compile(rf"\\|{_CONTROL.pattern}")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_MARKER = {open_marker: role for role, (open_marker, _) in TURN_MARKERS.items()}


def chat_template(
    add_generation_prompt: bool = False, learn_to_stop: bool = False
) -> Template:
    """Return the compiled template for this format, with loss spans covering assistant content.

    ``learn_to_stop`` also includes each assistant turn's EOS marker in the loss, and
    ``add_generation_prompt`` appends the opening marker of an assistant turn.
    """
    options = {
        "add_generation_prompt": add_generation_prompt,
        "learn_to_stop": learn_to_stop,
    }
    constants = {
        "bos": BOS,
        "marks": TURN_MARKERS,
        "other": CUSTOM_ROLE_MARKERS,
        **options,
    }
    return Template(TEMPLATE_SOURCE, constants, {"escape": escape})


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control string."""
    return _NEEDS_ESCAPE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted conversation, or in one part of it."""
    unparsed, *tokens = _CONTROL.split(formatted.removeprefix(BOS))
    markers = tokens[0::2]
    texts = list(map(unescape, tokens[1::2]))
    pos = 0
    while pos < len(markers) and not unparsed:
        role = _ROLE_BY_MARKER.get(markers[pos])
        expected = TURN_MARKERS.get(role, CUSTOM_ROLE_MARKERS)
        if markers[pos : pos + len(expected)] != expected:
            break
        yield (role, texts[pos]) if role else (texts[pos], texts[pos + 1])
        pos += len(expected)
        unparsed = texts[pos - 1]
    if unparsed or tokens[2 * pos :] not in ([], [TURN_MARKERS["assistant"][0], ""]):
        raise BadDataError("The text is not a sequence of marked turns.")
