"""Tests for chat templates and conversation formatting. All conversations are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from trackside.llm.chat import audit_formatted, format_conversations
from trackside.llm.chat_markup import (
    CONTROL_STRINGS,
    chat_template,
    escape,
    parse_turns,
    unescape,
)
from trackside.llm.tables import load
from trackside.llm.template_compiler import Stretch, Template
from trackside.llm.template_syntax import Node, TemplateError

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Yes"},
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]</s>\n😀", "INST"])
).map("".join)


def reference_digests(rows) -> list[tuple]:
    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, assistant_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        digests.append(
            (conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash)
        )
    return sort_rows(digests)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("a {# gone #} b {#- gone -#} c {{- ' }} ' -}} d", "a  bc }} d"),
        ("{{ '<' + messages[0].content | trim | upper + '>\\n' }}", "<HI>\n"),
        (
            "{{ messages[-1]['role'] }}{{ messages[9].role | default('?') }}",
            "assistant?",
        ),
        (
            "{% for m in messages %}{{ loop.index ~ m.role[:1] ~ (',' if not loop.last) }}"
            "{% endfor %}",
            "1u,2a",
        ),
        ("{% for m in messages[1:] %}{{ loop.previtem is none }}{% endfor %}", "True"),
        (
            "{% if 1 > 2 %}a{% elif 'x' not in ['y'] and 5 % 2 == 1 %}b{% else %}c{% endif %}",
            "b",
        ),
        ("{% set n = 1 %}{% if messages %}{% set n = 2 %}{% endif %}{{ n }}", "2"),
        (
            "{% set n = 1 %}{% for m in messages %}{% set n = n + 1 %}{{ n }}{% endfor %}{{ n }}",
            "221",
        ),
        ("{% set m = 'x' %}{% for m in ['a', 'b'] %}{{ m }}{% endfor %}{{ m }}", "abx"),
        (
            "{% if not messages %}{{ raise_exception('never') }}{% endif %}{{ messages | length }}",
            "2",
        ),
    ],
)
def test_renders_supported_template_syntax(source, expected):
    assert Template(source).render(MESSAGES) == (expected, [])


def test_folds_constants_and_eliminates_dead_branches():
    source = (
        "{{ bos | upper }}-{% if flag and messages %}no{% else %}{{ 1 + 2 }}{% endif %}"
    )
    tree = Template(source, {"bos": "<s>", "flag": False}).tree
    assert tree.parts == (Node("write", None, (Node("constant", "<S>-3"),)),)


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('x') }}",
        "{{ 'a'.upper() }}",
        "{{ messages | attr('x') }}",
        "{{ 'a' * 9 }}",
        "{{ '%9s' % 1 }}",
        "{% import 'os' %}",
        "{% if messages %}",
        "{% endfor %}",
        "{{ messages",
        "{{ }}",
        "{{ [1 }}",
        "{{ messages }}",
    ],
)
def test_rejects_malformed_templates_and_sandbox_violations(source):
    with pytest.raises(TemplateError):
        Template(source).render(MESSAGES)


def test_templates_cannot_access_python_attributes():
    assert (
        Template("{{ messages.__class__ }}{{ ''.__class__.__mro__ }}").render(MESSAGES)[
            0
        ]
        == ""
    )


def test_generation_markers():
    text, spans = chat_template(add_generation_prompt=True, learn_to_stop=True).render(
        MESSAGES
    )
    assert text == "<s>[INST] Hi [/INST][ANSWER]Yes</s>[ANSWER]"
    assert [text[start:end] for start, end in spans] == ["Yes</s>"]
    assert list(parse_turns(text)) == [("user", " Hi "), ("assistant", "Yes")]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    text, spans = chat_template().render(
        [{"role": role, "content": content} for role, content in turns]
    )
    assert list(parse_turns(text)) == turns
    assert [unescape(text[start:end]) for start, end in spans] == [
        content for role, content in turns if role == "assistant" and content
    ]
    assert not any(
        marker in escape(content) for marker in CONTROL_STRINGS for _, content in turns
    )


def test_sample_conversations_round_trip(spark, sample):
    turns = load(spark, sample, "conversations")
    audit = audit_formatted(format_conversations(turns, chat_template()))
    assert collect_sorted_tuples(audit.drop("formatted_chars")) == reference_digests(
        turns.collect()
    )


@pytest.mark.parametrize("part_bytes", [2**22, 2000])
def test_edge_case_rows_round_trip_with_and_without_splitting(spark, part_bytes):
    rows = [
        (1, n, ["user", "assistant"][n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2, None, "user", "late"),
        (2, 0, None, "b"),
        (2, 0, "tool", "a"),
        (None, 0, "user", "x"),
    ]
    rows += [(3, 0, "assistant", "again")] * 60 + [
        (4, 0, "assistant", random_text(1, 200_000))
    ]
    turns = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    audit = audit_formatted(format_conversations(turns, chat_template(), part_bytes))
    assert collect_sorted_tuples(audit.drop("formatted_chars")) == reference_digests(
        rows
    )


def test_long_conversation_parts_concatenate_to_full_text(spark):
    template = Template(
        "{{ messages[0].content }}/{{ messages | length }}:{% for m in messages %}"
        "{{ loop.index ~ loop.previtem.content ~ m.content ~ loop.nextitem.content ~ loop.last }};"
        "{% endfor %}{{ messages[-1].content }}"
    )
    rows = [
        (conv_id, 3 * n, "user", f"t{conv_id}.{n}")
        for conv_id in (1, 2)
        for n in range(90)
    ]
    parts = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), template, 3000
    )
    texts = [row.text for row in parts.filter("conv_id = 2").orderBy("part").collect()]
    assert len(texts) > 5
    assert (
        "".join(texts) == template.render([{"content": row[3]} for row in rows[90:]])[0]
    )


@pytest.mark.parametrize("places", ["1:", ":-1", "2:5", "9:"])
def test_loop_over_slice_can_be_rendered_in_parts(places):
    template = Template(
        f"<{{% for m in messages[{places}] %}}"
        "{{ loop.index ~ loop.previtem.content ~ m.content ~ loop.last }};{% endfor %}>"
    )
    messages = [{"content": letter} for letter in "abcdefgh"]
    parts = [
        Stretch(messages[start : start + 2], start, 8, dict(enumerate(messages)))
        for start in (0, 2, 4, 6)
    ]
    assert (
        "".join(template.render(part)[0] for part in parts)
        == template.render(messages)[0]
    )


def test_reports_template_errors_and_handles_empty_input(spark):
    template = Template(
        "{{ raise_exception('No user.') if messages[0].role != 'user' else 'ok' }}"
    )
    turns = spark.createDataFrame(
        [(1, 0, "user", "a"), (2, 0, "assistant", "b")], TURNS_SCHEMA
    )
    formatted = format_conversations(turns, template)
    assert collect_sorted_tuples(formatted, "conv_id", "text", "refusal") == [
        (1, "ok", None),
        (2, None, "No user."),
    ]
    assert audit_formatted(
        format_conversations(turns.limit(0), chat_template())
    ).isEmpty()
