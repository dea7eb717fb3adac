"""Exact set similarity and containment joins that avoid an all-pairs comparison.

Both inputs have a unique ``key`` and an array of distinct ``tokens``. The joins use prefix
filtering: with tokens sorted by ascending frequency, two sets that overlap enough must share some
of their rare tokens (Xiao et al., 2008; Wang et al., 2016). Sets are joined only on a *probe*, a
join key built from rare tokens, and each candidate pair is verified against the full sets. There
are no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.operators.columns import union_by_name
from trackside.operators.joins import Lookup, lookup_join
from trackside.sources.scratch import store, materialize_with_metrics

_SIDES = ["left", "right"]
# A probe with more sets than this on either side is split into blocks joined in separate tasks.
SETS_PER_BLOCK = 2_000
# Prevents floating-point rounding from making a bound too tight.
_EPSILON = 1e-9
# Each set also has a 256-bit bitmap signature, in which each token flips one bit.
_BITMAP_WORDS = [f"bits_{word}" for word in range(4)]


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two token sets: intersection size over union size."""
    overlap = F.size(F.array_intersect(left, right))
    return F.try_divide(overlap, F.size(left) + F.size(right) - overlap)


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each ``left_key``, ``right_key`` pair with Jaccard ``similarity`` >= ``threshold``."""
    return (
        similarity_candidates(left, right, threshold, block_size)
        .filter(_passes_overlap_bound(threshold))
        .select(
            "left_key",
            "right_key",
            jaccard("left_tokens", "right_tokens").alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
        .distinct()
    )


def similarity_candidates(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Generate candidate pairs for ``similarity_join``, with one row per shared probe.

    A probe combines two rare tokens with the size band of the right set; bands double in width.
    A left set probes each band that could contain a match, with fewer probes where more overlap
    is required.
    """
    (sorted_sets, max_frequency), size = _sort_tokens_by_frequency(left, right), F.size(
        "tokens"
    )
    min_match_size = F.greatest(F.ceil(size * threshold - _EPSILON), F.lit(1))
    bands = F.sequence(
        _size_band(min_match_size), _size_band(F.floor(size / threshold + _EPSILON))
    )
    min_size_in_band = F.greatest(min_match_size, F.expr("shiftleft(1L, band)"))
    min_overlap = F.ceil(
        (size + min_size_in_band) * (threshold / (1 + threshold)) - _EPSILON
    )
    left = _filter_side(sorted_sets, "left").withColumn("band", F.explode(bands))
    right = _filter_side(sorted_sets, "right").withColumn("band", _size_band(size))
    return _join_in_blocks(
        _token_pair_probes(left, min_overlap, threshold),
        _token_pair_probes(right, min_match_size, threshold),
        block_size if max_frequency > block_size else None,
    )


def _size_band(size: Column) -> Column:
    return F.length(F.bin(size)) - 1


def _token_pair_probes(
    sets: DataFrame, min_overlap: Column, threshold: float
) -> DataFrame:
    """Generate the probes for a required ``min_overlap``, each with its first token's position.

    Tokens are hashed into buckets and paired only within a bucket, which limits the probe count
    for large sets. By the pigeonhole principle, two of any n + 1 shared tokens fall in the same
    one of n buckets. Sets that may share just one token use no buckets and pair each token with
    itself.
    """
    band_min_overlap = f"ceil(shiftleft(1L, band) * {threshold}D - {_EPSILON}D)"
    n_buckets = F.expr(
        f"least({band_min_overlap} - 1, greatest(1, shiftleft(1L, band) DIV 16))"
    )
    prefix_length = (F.size("tokens") - min_overlap + n_buckets + 1).cast("int")
    sets = sets.withColumns(
        {"n_classes": n_buckets, "rare": F.slice("tokens", 1, prefix_length)}
    )
    first_tokens = sets.selectExpr("*", "posexplode(rare) AS (place, first)")
    second_token_expr = (
        "explode(IF(n_classes = 0, array(first), slice(rare, place + 2, size(rare))))"
    )
    pairs = first_tokens.selectExpr("*", f"{second_token_expr} AS second").filter(
        "n_classes = 0 OR (bigint(hash(first)) - hash(second)) % greatest(n_classes, 1) = 0"
    )
    return pairs.withColumn("probe", F.xxhash64("band", "first", "second"))


def _passes_overlap_bound(threshold: float) -> Column:
    """Build a predicate that prunes candidate pairs using a cheap upper bound on their overlap."""
    left_size = F.size("left_tokens")
    right_size = F.size("right_tokens")
    # Bitmap Hamming distance is a lower bound on the symmetric difference (Sandes et al., 2020).
    hamming_distance = sum(
        F.expr(f"bit_count(left_{word} ^ right_{word})") for word in _BITMAP_WORDS
    )
    max_overlap = F.least(
        left_size, right_size, (left_size + right_size - hamming_distance) / 2
    )
    return (
        max_overlap
        >= (left_size + right_size) * (threshold / (1 + threshold)) - _EPSILON
    )


def containment_join(
    left: DataFrame, right: DataFrame, block_size: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return each ``left_key``, ``right_key`` pair where one non-empty set contains the other.

    Each set probes with its rarest token as the subset, and with all its tokens as the superset.
    """
    sorted_sets, max_frequency = _sort_tokens_by_frequency(left, right)
    tokens = sorted_sets.selectExpr("*", "posexplode(tokens) AS (place, token)")
    token_roles = tokens.selectExpr(
        "*", "explode(IF(place = 0, array(true, false), array(false))) AS inner"
    )
    probes = token_roles.withColumn(
        "probe", F.expr("xxhash64(token, inner = (side = 'left'))")
    )
    sides = (_filter_side(probes, side) for side in _SIDES)
    candidates = _join_in_blocks(
        *sides, block_size if max_frequency > block_size else None
    )
    min_size = F.least(F.size("left_tokens"), F.size("right_tokens"))
    matches = candidates.filter(
        F.size(F.array_intersect("left_tokens", "right_tokens")) == min_size
    )
    return matches.select("left_key", "right_key").distinct()


def _sort_tokens_by_frequency(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, int]:
    """Return the sets with tokens sorted rarest first, and the highest token frequency."""
    sides = zip(_SIDES, [left, right], strict=True)
    all_sets = store(
        union_by_name(sets.withColumn("side", F.lit(side)) for side, sets in sides)
    )
    tokens = all_sets.select("side", "key", F.explode("tokens").alias("token"))
    tokens_with_counts = lookup_join(tokens, tokens.groupBy("token").count(), ["token"])
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    bit_index = F.pmod(F.hash("token"), F.lit(64 * len(_BITMAP_WORDS)))
    bitmap = [
        F.expr(
            f"bit_xor(IF(bit DIV 64 = {index}, shiftleft(1L, bit % 64), 0)) AS {word}"
        )
        for index, word in enumerate(_BITMAP_WORDS)
    ]
    sets = tokens_with_counts.withColumn("bit", bit_index).groupBy("side", "key")
    sets = sets.agg(
        sorted_tokens.alias("tokens"), *bitmap, F.max("count").alias("n_holders")
    )
    sets, metrics = materialize_with_metrics(sets, most_holders=F.max("n_holders"))
    return sets.drop("n_holders"), metrics["most_holders"] or 0


def _filter_side(sets: DataFrame, side: str) -> DataFrame:
    return sets.filter(F.col("side") == side)


def _join_in_blocks(
    left: DataFrame, right: DataFrame, block_size: int | None
) -> DataFrame:
    """Join on ``probe``. ``block_size`` is None if no probe can be frequent enough to split."""
    sides, join_keys = [left, right], ["probe"]
    if block_size:
        sides, join_keys = _with_blocks(sides, block_size), [
            "probe",
            "left_block",
            "right_block",
        ]
    payload_cols = ["key", "tokens", *_BITMAP_WORDS]
    left, right = (
        probes.selectExpr(
            *join_keys, *(f"{name} AS {side}_{name}" for name in payload_cols)
        )
        for side, probes in zip(_SIDES, sides, strict=True)
    )
    # Force a sort-merge join, since Spark might broadcast based on its pre-explode size estimate.
    return left.hint("merge").join(right, join_keys)


def _with_blocks(sides: list[DataFrame], block_size: int) -> list[DataFrame]:
    """Assign each set to a block on its own side and replicate it for each block on the other."""
    grouped = union_by_name(probes.select("probe", "side") for probes in sides).groupBy(
        "probe"
    )
    block_counts = (
        f"ceil(count_if(side = '{side}') / {block_size}) AS {side}_blocks"
        for side in _SIDES
    )
    hot_probes = Lookup(
        grouped.agg(*map(F.expr, block_counts)).filter("left_blocks * right_blocks > 1")
    )
    return [
        hot_probes.join_to(probes, ["probe"]).selectExpr(
            "*",
            f"pmod(hash(key), coalesce({side}_blocks, 1)) AS {side}_block",
            f"explode(sequence(0L, coalesce({other_side}_blocks, 1) - 1)) AS {other_side}_block",
        )
        for probes, side, other_side in zip(
            sides, _SIDES, reversed(_SIDES), strict=True
        )
    ]
