"""Render conversations with a compiled chat template and compute their loss spans."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.llm.chat_markup import parse_turns, unescape
from trackside.llm.tables import coalesce_to_empty
from trackside.llm.tasks import map_rows
from trackside.llm.template_compiler import Stretch, Template
from trackside.llm.template_syntax import TemplateError
from trackside.operators.joins import Lookup
from trackside.operators.ordering import with_exclusive_prefix_sum
from trackside.sources.scratch import store

PART_BYTES = 2**22
_BYTES_PER_TURN = 256
_FORMATTED_SCHEMA = (
    "conv_id bigint, part int, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, refusal string"
)
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_TURN_SORT_FIELDS = ["is_unnumbered", "turn", "role", "content"]


def format_conversations(
    turns_df: DataFrame, template: Template, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one text per conversation.

    The template receives ``messages``, each with ``role`` and ``content``. Returns ``conv_id``,
    ``part``, ``text``, ``loss_spans`` (end-exclusive code point ranges in ``text``), ``refusal``
    and ``is_whole``. On a template error, ``text`` is null and ``refusal`` holds the message.

    A conversation larger than ``part_bytes`` is split at turn boundaries and rendered in parallel.
    Concatenating its parts in order gives exactly the unsplit text. This requires a template with
    a single loop over ``messages`` or a slice of it, accessing only adjacent messages and the first
    and last message; any other template rejects the parts.

    Null texts and roles become empty strings. Ties on turn number are broken by role and text,
    null turn numbers sort last, and duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation. Empty input returns no rows. Extra columns are ignored.
    """
    turns_df = turns_df.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        coalesce_to_empty("role"),
        coalesce_to_empty("text").alias("content"),
    )
    turn_bytes = (
        F.octet_length("role").cast("bigint")
        + F.octet_length("content")
        + _BYTES_PER_TURN
    )
    oversized = Lookup(
        turns_df.groupBy("key")
        .agg(F.sum(turn_bytes).alias("n"))
        .filter(F.col("n") > part_bytes)
    )
    if oversized.is_empty:
        return _render_chunks(_group_conversations(turns_df), template, is_whole=True)
    unsplit_df = _group_conversations(oversized.join_to(turns_df, ["key"], "left_anti"))
    parts_df = _parts(
        oversized.join_to(turns_df, ["key"], "left_semi").withColumn(
            "size", turn_bytes
        ),
        part_bytes,
    )
    return _render_chunks(unsplit_df, template, True).unionByName(
        _render_chunks(parts_df, template, False)
    )


def audit_formatted(formatted_df: DataFrame) -> DataFrame:
    """Parse conversations in the ``chat_markup`` format and compute checksums of their content.

    ``turns_sha256`` covers role, newline, text, newline of each turn; ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans. SHA-256 digests cannot be merged, so
    the parts of a split conversation stream through one task in order. Rejected rows are excluded.
    """
    formatted_df = formatted_df.filter("refusal IS NULL")
    parts_df = formatted_df.filter("NOT is_whole").repartition("conv_id")
    ordered_dfs = [
        formatted_df.filter("is_whole"),
        parts_df.sortWithinPartitions("conv_id", "part"),
    ]
    unsplit_df, split_df = (
        df.select("conv_id", "text", "loss_spans") for df in ordered_dfs
    )
    return map_rows(unsplit_df, _compute_digests, _AUDIT_SCHEMA).unionByName(
        map_rows(split_df, _compute_digests, _AUDIT_SCHEMA)
    )


def _collect_messages() -> Column:
    sorted_turns = F.array_sort(F.collect_list(F.struct(*_TURN_SORT_FIELDS)))
    return F.transform(
        sorted_turns, lambda turn: turn.dropFields(*_TURN_SORT_FIELDS[:2])
    ).alias("messages")


def _group_conversations(turns_df: DataFrame) -> DataFrame:
    conversations_df = turns_df.groupBy("key").agg(_collect_messages())
    return conversations_df.selectExpr("key.conv_id", "0 AS part", "messages")


def _parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations into size-bounded parts, each with its offset and context messages."""
    turns_df = store(turns_df.withColumn("copy", F.monotonically_increasing_id()))
    turns_df = with_exclusive_prefix_sum(
        turns_df, ["key", *_TURN_SORT_FIELDS, "copy"], "size", "before"
    )
    bucket_col = F.expr(f"before div {part_bytes}").alias("cut")
    parts_df = store(turns_df.groupBy("key", bucket_col).agg(_collect_messages()))

    part_window = Window.partitionBy("key").orderBy("cut")
    n_turns = F.size("messages").cast("bigint")
    context_df = parts_df.select("key", "cut", n_turns.alias("n")).select(
        "key",
        "cut",
        (F.row_number().over(part_window) - 1).alias("part"),
        (F.sum("n").over(part_window) - F.col("n")).alias("offset"),
        F.sum("n").over(Window.partitionBy("key")).alias("total"),
        F.first("cut").over(part_window).alias("first_cut"),
        F.lag("cut").over(part_window).alias("previous_cut"),
        F.lead("cut").over(part_window).alias("next_cut"),
        F.max("cut").over(Window.partitionBy("key")).alias("last_cut"),
    )
    context_indices = {"first": 1, "previous": -1, "next": 1, "last": -1}
    for name, index in context_indices.items():
        boundary_df = parts_df.select("key", "cut", F.element_at("messages", index))
        context_df = context_df.join(
            boundary_df.toDF("key", f"{name}_cut", name), ["key", f"{name}_cut"], "left"
        )
    joined_df = parts_df.join(context_df, ["key", "cut"])
    return joined_df.select(
        "key.conv_id", "part", "messages", "offset", "total", *context_indices
    )


def _render_chunks(
    chunks_df: DataFrame, template: Template, is_whole: bool
) -> DataFrame:
    rendered_df = map_rows(
        chunks_df, partial(_render_partition, template), _FORMATTED_SCHEMA
    )
    return rendered_df.withColumn("is_whole", F.lit(is_whole))


def _render_partition(template: Template, rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, part, messages, *context in rows:
        if context:
            offset, total, *context_messages = context
            indices = [0, offset - 1, offset + len(messages), total - 1]
            messages = Stretch(
                messages,
                offset,
                total,
                dict(zip(indices, context_messages, strict=True)),
            )
        try:
            yield conv_id, part, *template.render(messages), None
        except TemplateError as error:
            yield conv_id, part, None, None, str(error)


def _compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for _, text, spans in parts:
            turns = [f"{role}\n{content}\n" for role, content in parse_turns(text)]
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in spans
            )
            turns_hash.update("".join(turns).encode())
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            n_chars += len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars
