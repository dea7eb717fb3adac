"""Quality filter for highly repetitive texts.

Coverage is the fraction of a text's word characters that belong to a line or word n-gram already
seen earlier in that text. Metrics are vectorized over each batch using rolling hashes, and no
shuffle is required.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.arrays import concat_ranges, run_offsets, splitmix64
from trackside.llm.tables import load_documents, coalesce_to_empty
from trackside.llm.tasks import configure_arrow_batch_size, split_batches
from trackside.llm.words import Words, non_whitespace_alphabet

SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must satisfy to pass the repetition filter.

    Short n-grams recur in any long prose, so their thresholds are higher. Up to
    ``free_characters`` repeated characters never violate a coverage threshold, so a short text is
    not rejected for a single repeated sentence.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    free_characters: int = 120
    max_line_coverage: float = 0.20
    max_gram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.35, 4: 0.27, 5: 0.22, 6: 0.20, 8: 0.18, 10: 0.15}
    )


def repetition_signals(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of the ``score_documents`` counts, coverages and flags for a text column."""
    fields = [f"{name} bigint" for name in _COUNTS] + [
        "base_failed boolean",
        "kept boolean",
    ]
    fields += [f"{name} double" for name in _coverage_thresholds(rules)]

    @F.arrow_udf(", ".join(fields))
    def signals(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        alphabet = non_whitespace_alphabet()
        batches = (
            pa.record_batch({"text": column.fill_null("")}) for column in columns
        )
        for batch in split_batches(batches, "text"):
            words = Words(batch["text"].to_pylist(), alphabet)
            yield pa.record_batch(
                _compute_repetition_metrics(words, rules)
            ).to_struct_array()

    return signals(text)


def score_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return repetition metrics and a ``kept`` flag for each row of ``doc_id`` and ``text``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words in any repeated trigram. ``base_failed`` is true if the
    text is too short or has too many such words. ``kept`` is true if ``base_failed`` is false and
    ``line_coverage`` and every ``gram<n>_coverage`` are within their thresholds.

    A null or empty text scores 0 on every metric and is rejected. Long texts are not truncated.
    Rows are scored independently, regardless of ids or duplicates; other columns are ignored.
    """
    configure_arrow_batch_size(documents.sparkSession)
    signals = repetition_signals(F.col("text"), rules).alias("signals")
    return documents.select("doc_id", signals).select("doc_id", "signals.*")


def drop_repetitive(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``score_documents`` flags as ``kept``, with all their columns."""
    configure_arrow_batch_size(documents.sparkSession)
    return documents.filter(
        repetition_signals(coalesce_to_empty("text"), rules)["kept"]
    )


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it is suitable for training."""
    return score_documents(load_documents(spark, sf_dir))


def _coverage_thresholds(rules: QualityRules) -> dict[str, float]:
    sorted_thresholds = sorted(rules.max_gram_coverage.items())
    ngram_thresholds = {
        f"gram{n}_coverage": threshold for n, threshold in sorted_thresholds
    }
    return {"line_coverage": rules.max_line_coverage, **ngram_thresholds}


def _compute_repetition_metrics(
    words: Words, rules: QualityRules
) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    lengths = words.stops - words.starts

    def count_chars(word_indices: np.ndarray | slice) -> np.ndarray:
        return np.bincount(
            words.owners[word_indices], lengths[word_indices], n_texts
        ).astype(np.int64)

    word_chars = count_chars(slice(None))
    first_words, line_sizes = _find_duplicate_lines(words)
    covered_chars = {
        "line_coverage": count_chars(concat_ranges(first_words, line_sizes))
    }
    for n, starts, seen_before in _find_repeated_ngrams(
        words, {_REPEAT_WINDOW, *rules.max_gram_coverage}
    ):
        covered_chars[f"gram{n}_coverage"] = count_chars(
            _covered_word_indices(starts[seen_before], n)
        )
        if n == _REPEAT_WINDOW:
            n_repeat_words = np.bincount(
                words.owners[_covered_word_indices(starts, n)], minlength=n_texts
            )

    thresholds = _coverage_thresholds(rules)
    coverages = {
        name: covered_chars[name] / np.maximum(word_chars, 1) for name in thresholds
    }
    violations = [
        (coverages[n] > thresholds[n]) & (covered_chars[n] > rules.free_characters)
        for n in thresholds
    ]
    exceeds_repeat_limit = (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )
    base_failed = (words.counts < rules.min_words) | exceeds_repeat_limit
    symbol_indices = np.flatnonzero(
        np.isin(words.characters, list(map(ord, SYMBOLS)), kind="sort")
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_indices, words.text_offsets)),
        "n_dup_lines": np.bincount(words.owners[first_words], minlength=n_texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & ~np.any(violations, axis=0),
        **coverages,
    }


def _find_duplicate_hashes(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash repeats within its text, and whether it occurred earlier."""
    keys = hashes ^ splitmix64(text_indices)
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    is_repeated = np.empty(len(keys), bool)
    seen_before = np.ones(len(keys), bool)
    is_repeated[order] = np.repeat(np.diff(runs) > 1, np.diff(runs))
    seen_before[np.minimum.reduceat(order, runs[:-1])] = False
    return is_repeated, seen_before


def _find_repeated_ngrams(
    words: Words, sizes: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size, the start indices of its repeated n-grams, and a mask of those seen before.

    An n-gram can only repeat where a shorter one does, so each size checks fewer positions.
    """
    starts = np.arange(len(words))
    for n in sorted(sizes):
        starts = starts[words.fits(starts, n)]
        is_repeated, seen_before = _find_duplicate_hashes(
            words.grams(starts, n), words.owners[starts]
        )
        starts = starts[is_repeated]
        yield n, starts, seen_before[is_repeated]


def _find_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each line that duplicates an earlier one."""
    stops = np.flatnonzero(words.characters == ord("\n"))
    starts = np.concatenate([[0], stops + 1])
    first_words = np.searchsorted(words.starts, starts)
    word_counts = np.diff(first_words)
    line_indices = np.flatnonzero(word_counts)
    hashes = words.of_characters.between(starts[line_indices], stops[line_indices])
    _, seen_before = _find_duplicate_hashes(
        hashes, words.owners[first_words[line_indices]]
    )
    return (
        first_words[line_indices[seen_before]],
        word_counts[line_indices[seen_before]],
    )


def _covered_word_indices(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the distinct word indices covered by the n-grams at ``starts`` (sorted ascending)."""
    return concat_ranges(starts, np.minimum(np.diff(starts, append=starts[-1:] + n), n))
