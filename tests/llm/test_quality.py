import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from trackside.llm.quality import (
    QualityRules,
    drop_repetitive,
    score_documents,
    repetition_quality,
)
from trackside.llm.tables import load

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text: str | None) -> dict:
    text, rules = text or "", QualityRules()
    words = WORD.findall(text)
    word_chars = sum(map(len, words))
    seen, dup_lines = set(), []
    for line in filter(WORD.search, text.split("\n")):
        dup_lines += [line] * (line in seen)
        seen.add(line)
    dup_chars = {
        "line_coverage": sum(
            len(word) for line in dup_lines for word in WORD.findall(line)
        )
    }
    for n in rules.max_gram_coverage:
        seen, dup_positions = set(), set()
        for i in range(len(words) - n + 1):
            dup_positions.update(
                range(i, i + n) if tuple(words[i : i + n]) in seen else []
            )
            seen.add(tuple(words[i : i + n]))
        dup_chars[f"gram{n}_coverage"] = sum(len(words[pos]) for pos in dup_positions)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat = len(
        {i + k for i, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)}
    )
    coverage = {name: n / max(word_chars, 1) for name, n in dup_chars.items()}
    limits = [rules.max_line_coverage, *rules.max_gram_coverage.values()]
    within_limits = [
        n <= max(120, limit * word_chars)
        for n, limit in zip(dup_chars.values(), limits)
    ]
    base_failed = len(words) < 50 or 100 * n_repeat > 50 * len(words)
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(dup_lines),
        "n_repeat_words": n_repeat,
        "base_failed": base_failed,
        "kept": not base_failed and all(within_limits),
        **coverage,
    }


def assert_metrics_match_reference(scored, texts: dict):
    actual = {row.doc_id: row.asDict() for row in scored.collect()}
    assert actual == {
        doc_id: {"doc_id": doc_id, **reference_metrics(text)}
        for doc_id, text in texts.items()
    }


def test_metrics_match_reference_on_sample(spark, sample):
    texts = dict(load(spark, sample, "documents").select("doc_id", "text").collect())
    assert_metrics_match_reference(repetition_quality(spark, sample), texts)


def test_metrics_match_reference_on_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices("ab é\n\n  #\r", k=rng.randrange(300))) for _ in range(300)
    ]
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    complement = thue_morse.translate(str.maketrans("ab", "ba"))
    long_text = random_text(1, 120_000) + " " + random_text(1, 500)
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *fuzz_texts, f"{thue_morse}\n{complement}", long_text]
        )
    )
    assert_metrics_match_reference(
        score_documents(spark.createDataFrame(texts.items(), DOCUMENTS_SCHEMA)), texts
    )


@pytest.mark.parametrize(
    ("text", "base_failed", "kept"),
    [
        (random_text(1, 49), True, False),
        (random_text(1, 50), False, True),
        (
            f"{random_text(1, 13)}\n{random_text(2, 35)}\n{random_text(1, 13)}",
            False,
            True,
        ),
        (
            f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}",
            False,
            False,
        ),
        (
            f"{random_text(1, 26)} {random_text(2, 48)} {random_text(1, 26)}",
            True,
            False,
        ),
    ],
    ids=[
        "too short",
        "just long enough",
        "a notice twice",
        "half repeats",
        "over half",
    ],
)
def test_quality_flags_at_thresholds(spark, text, base_failed, kept):
    scored = score_documents(spark.createDataFrame([(1, text)], DOCUMENTS_SCHEMA))
    assert collect_sorted_tuples(scored, "base_failed", "kept") == [(base_failed, kept)]


def test_filter_preserves_null_ids_duplicate_rows_and_all_columns(spark):
    valid_text = random_text(1, 80)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (None, valid_text),
        (2, None),
        (3, "spam " * 99),
    ]
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert collect_sorted_tuples(drop_repetitive(documents)) == collect_sorted_tuples(
        documents.filter(documents.text == valid_text)
    )
    assert score_documents(documents).count() == len(rows)
    assert score_documents(documents.limit(0)).isEmpty()
