"""Detect each file's licence from its own notice or from the nearest ancestor licence file.

Candidate passages are matched against templates by the cosine similarity of their sparse TF-IDF
vectors. These passages are highly repetitive, so they are deduplicated before scoring. Only
built-in Spark functions are used.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.llm.licence_templates import ALL_RIGHTS_RESERVED, standard_templates
from trackside.llm.tables import coalesce_to_empty
from trackside.operators.joins import Lookup
from trackside.sources.scratch import store

MIN_SIMILARITY = 0.6
UNRECOGNISED = "NOASSERTION"

# Out-of-vocabulary terms get the IDF of a term that occurs in half of the licences.
_UNKNOWN_IDF = 1 + math.log(2)
_LICENCE_FILE = (
    r"(?i)^((un)?licen[sc]e|copying)([-_][\w-]*(\.\d+)?|\.lesser)?(\.(txt|md|rst))?$"
)
# Every template contains one of these keywords, so passages without any are not scored.
LICENCE_KEYWORD_PATTERN = r"licen[sc]|copyright|rights reserved|public domain|creative commons|cc[ -]by|cc0|gpl"
_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*+\n"
_COPYRIGHT_HOLDER = r"(?m)copyright[ (c)©]*+\d{4}.*?(?=all rights reserved|\. |$)"
# Version numbers are kept as single tokens, and "3.0" is normalised to "3".
_WORD = r"\d++(?:\.\d++)?|[\p{L}\p{N}]++"
_STOPWORD_PATTERN = r"\b(?:the|an?)\b|(?<=\d)\.0\b"


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
    keyword_pattern: str = LICENCE_KEYWORD_PATTERN,
) -> DataFrame:
    """Resolve the licence for each row of ``doc_id``, ``repository``, ``path`` and ``text``.

    Returns the first three columns plus ``licence``, ``similarity``, ``basis`` and ``stated_in``,
    the path of the declaring file. The basis is ``licence_file`` or ``notice`` if the file declares
    its own licence, in its header or anywhere else; ``inherited`` if the licence comes from the
    licence file in the nearest ancestor directory; and otherwise ``none``, with null licence fields.

    A licence file that matches no template is ``UNRECOGNISED`` and still overrides those in parent
    directories. Within a file or directory, a grant takes precedence over "all rights reserved",
    followed by the highest similarity. Ties are broken by licence name and path.

    Null and empty texts match no template. A file with a null repository or path neither inherits
    nor propagates a licence. Null ids and duplicate rows are preserved. Long texts are not
    truncated. Empty input returns no rows. Extra columns are ignored.
    """
    segments = F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", "."))
    is_licence_file = F.substring_index(coalesce_to_empty("path"), "/", -1).rlike(
        _LICENCE_FILE
    )
    parsed = files.select(
        "doc_id",
        "repository",
        "path",
        F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))).alias(
            "directory"
        ),
        is_licence_file.alias("is_licence_file"),
        _extract_passages(
            coalesce_to_empty("text"), is_licence_file, keyword_pattern
        ).alias("passages"),
    )
    parsed = store(
        parsed.withColumn("wording", F.md5(F.array_join("passages", "\n\n")))
    )

    passages = parsed.select("wording", F.explode("passages").alias("passage"))
    passages = passages.withColumn("digest", F.md5("passage"))
    distinct_passages = passages.drop("wording").distinct()
    scores = _match_templates(
        distinct_passages, templates or standard_templates(), min_similarity
    )
    matches = _best_match_per_key(
        scores.join_to(passages.drop("passage"), ["digest"], "inner"), "wording"
    )
    detected = matches.join_to(parsed.drop("passages"), ["wording"])
    licence = F.coalesce("licence", F.when(F.col("is_licence_file"), UNRECOGNISED))
    detected = detected.withColumn("licence", licence).withColumn(
        "stated_in", F.col("path")
    )
    own_licence = F.when(
        F.isnotnull("licence"), F.struct("licence", "similarity", "stated_in")
    )
    detected = detected.withColumn("own", own_licence)

    resolved = _nearest_licence_files(detected).join_to(
        detected, ["repository", "directory"]
    )
    basis = F.when(F.col("is_licence_file"), "licence_file").when(
        F.isnotnull("own"), "notice"
    )
    basis = basis.when(F.isnotnull("inherited"), "inherited").otherwise("none")
    resolved = resolved.withColumns(
        {"verdict": F.coalesce("own", "inherited"), "basis": basis}
    )
    return resolved.select("doc_id", "repository", "path", "verdict.*", "basis")


def _extract_passages(
    text: Column, is_licence_file: Column, keyword_pattern: str
) -> Column:
    """Extract lines, paragraphs and comment blocks with a keyword, and licence files in full."""
    pattern = f"(?i){keyword_pattern}"
    parts = F.concat(F.split(text, "\n"), F.split(text, _BLANK_LINE))
    matching_parts = F.when(
        text.rlike(pattern), F.filter(parts, lambda part: part.rlike(pattern))
    )
    full_text = F.when(is_licence_file, F.array(text))
    return F.array_distinct(
        F.flatten(F.array_compact(F.array(matching_parts, full_text)))
    )


def _term_frequencies(df: DataFrame, text_col: str, *keys: str) -> DataFrame:
    """Return each text's unigrams and bigrams with ``tf`` (1 + ln count) and ``sum_of_squares``.

    Terms are counted by sorting them within each row, which avoids a shuffle.
    """
    normalised = F.regexp_replace(
        F.regexp_replace(F.lower(text_col), _COPYRIGHT_HOLDER, " "),
        _STOPWORD_PATTERN,
        "",
    )
    bigrams = "transform(words, (word, i) -> concat(word, ' ', get(words, i + 1)))"
    run_ends = "transform(terms, (term, i) -> IF(term <=> get(terms, i + 1), NULL, i))"
    entry = "struct(terms[last] AS term, 1 + ln(last - coalesce(get(ends, i - 1), -1)) AS tf)"
    sum_of_squares = (
        "aggregate(vector, 0D, (total, entry) -> total + entry.tf * entry.tf)"
    )
    return (
        df.select(
            *keys, F.regexp_extract_all(normalised, F.lit(_WORD), 0).alias("words")
        )
        .selectExpr(
            *keys, f"sort_array(array_compact(concat(words, {bigrams}))) AS terms"
        )
        .selectExpr("*", f"array_compact({run_ends}) AS ends")
        .selectExpr(*keys, f"transform(ends, (last, i) -> {entry}) AS vector")
        .selectExpr("*", f"{sum_of_squares} AS sum_of_squares")
        .selectExpr(*keys, "sum_of_squares", "inline_outer(vector)")
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> Lookup:
    """Build an inverted index from ``term`` to its ``idf`` and ``postings`` of template weights.

    IDF is computed over the licences, so scores are comparable across corpora.
    """
    entries = F.from_json(F.lit(json.dumps(templates)), "array<array<string>>")
    entries = spark.range(0, 1, 1, 1).select(F.posexplode(entries))
    entries = entries.selectExpr(
        "pos AS template", "col[0] AS licence", "col[1] AS text"
    )
    n_licences = len({licence for licence, _ in templates})
    doc_freq = F.size(F.collect_set("licence").over(Window.partitionBy("term")))
    weighted = _term_frequencies(entries, "text", "template", "licence")
    weighted = weighted.withColumn("idf", 1 + F.log(n_licences / doc_freq))
    norm = F.sqrt(
        F.sum((F.col("tf") * F.col("idf")) ** 2).over(Window.partitionBy("template"))
    )
    weighted = weighted.withColumn("unit_weight", F.col("tf") * F.col("idf") / norm)
    postings = F.collect_list(F.struct("template", "licence", "unit_weight")).alias(
        "postings"
    )
    return Lookup(weighted.groupBy("term", "idf").agg(postings))


def _match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> Lookup:
    """Return the ``licence`` and ``similarity`` of the best template for each passage ``digest``.

    Only terms in the template vocabulary are aggregated; the others contribute only to the norm.
    """
    index = _build_template_index(passages.sparkSession, templates)
    known_terms = index.join_to(
        _term_frequencies(passages, "passage", "digest"), ["term"], "inner"
    )
    known_norm_sq = F.sum((F.col("tf") * F.col("idf")) ** 2)
    unknown_norm_sq = _UNKNOWN_IDF**2 * (
        F.max("sum_of_squares") - F.sum(F.col("tf") ** 2)
    )
    vectors = known_terms.groupBy("digest").agg(
        F.sqrt(known_norm_sq).alias("known_norm"),
        F.sqrt(known_norm_sq + unknown_norm_sq).alias("norm"),
        F.collect_list(F.struct("term", "tf")).alias("vector"),
    )
    # Prune early: known_norm / norm is an upper bound on the cosine similarity.
    candidates = vectors.filter(F.expr("round(known_norm / norm, 9)") >= min_similarity)
    terms = index.join_to(
        candidates.select("digest", "norm", F.inline("vector")), ["term"], "inner"
    )
    products = terms.selectExpr(
        "digest", "tf * idf / norm AS weight", "inline(postings)"
    )
    similarity = F.expr("round(sum(weight * unit_weight), 9) AS similarity")
    scores = products.groupBy("digest", "template", "licence").agg(similarity)
    return _best_match_per_key(
        scores.filter(F.col("similarity") >= min_similarity), "digest"
    )


def _best_match_per_key(scores: DataFrame, key: str) -> Lookup:
    best_match = F.min_by(F.struct("licence", "similarity"), _licence_sort_key()).alias(
        "best"
    )
    return Lookup(scores.groupBy(key).agg(best_match).select(key, "best.*"))


def _nearest_licence_files(files: DataFrame) -> Lookup:
    """Return the ``inherited`` licence for each ``repository`` and ``directory``.

    There are far fewer directories than files, so only directories are exploded into ancestors.
    """
    licence_files = files.filter("is_licence_file")
    dir_licences = licence_files.groupBy(
        "repository", F.col("directory").alias("ancestor")
    )
    dir_licences = Lookup(
        dir_licences.agg(F.min_by("own", _licence_sort_key("path")).alias("licence"))
    )
    directories = files.select("repository", "directory").dropna().distinct()
    ancestors = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    dir_ancestors = directories.withColumn("ancestor", F.explode(F.expr(ancestors)))
    dir_ancestors = dir_licences.join_to(
        dir_ancestors, ["repository", "ancestor"], "inner"
    )
    nearest_licence = F.max_by("licence", F.size("ancestor")).alias("inherited")
    return Lookup(dir_ancestors.groupBy("repository", "directory").agg(nearest_licence))


def _licence_sort_key(*tiebreakers: str) -> Column:
    no_grant_flags = [
        F.col("licence") == UNRECOGNISED,
        F.col("licence") == ALL_RIGHTS_RESERVED,
    ]
    return F.struct(*no_grant_flags, -F.col("similarity"), "licence", *tiebreakers)
