"""Probabilistic record linkage of unmatched and ambiguous labels to catalogue entries.

Labels that already resolve to one position are the training examples for two models. The name
model scores name similarity. It uses aliased labels as published; the others match exactly, so
they are first perturbed to mimic real label noise. Names are also spliced together to create
negative samples that match no station. The location model scores a station's distance from its
route neighbours. It contrasts each example with a negative sample: a station of the same name at
another example's position. The odds of the two models are multiplied.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.functions.geo import cartesian_km, is_valid_position
from trackside.functions.text import normalize_name, trigrams, words
from trackside.operators.columns import union_by_name
from trackside.operators.dedup import first_per_key
from trackside.operators.joins import lookup_join
from trackside.operators.regression import fit_log_odds
from trackside.operators.similarity import jaccard, containment_join, similarity_join
from trackside.operators.skew import allow_skew_split
from trackside.plans.punctuality.records import load_records
from trackside.plans.stations.matching import load_entries, load_labels
from trackside.schemas import POSITION_KEYS, ROUTE_KEYS
from trackside.session import run_concurrently
from trackside.sources.scratch import store, materialize_with_metrics

# An entry is a candidate if its name is at least this similar, or one name has all the other's words.
_MIN_SIMILARITY = 0.5
# Approximate cap on hash-sampled training examples; the models have only seven weights.
MAX_EXAMPLES = 2_000
_NEGATIVE_POOL_SIZE = 50
_DEFAULT_JOURNEY_MINUTES = 180


def link_labels(
    records: DataFrame,
    labels: DataFrame,
    entries: DataFrame,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the most likely entry for each label that matches no entry or several positions.

    ``problem`` is ``unmatched`` or ``ambiguous``. ``confidence`` is the entry's probability,
    normalised over the label's candidates and the no-match outcome. The entry's columns are
    null if the label has no candidates. ``names_learnt`` is false if there were too few examples
    to fit the name model and trigram similarity was used as a fallback. ``places_learnt`` is
    false if the location model could not be fitted.
    """
    position = (
        F.when(is_valid_position(), F.col(name)).alias(name) for name in POSITION_KEYS
    )
    named_entries = entries.dropna(subset="nom_gare").select(
        "gare_clean", *position, "src_pos", "nom_gare"
    )
    stations = store(
        first_per_key(named_entries, ["gare_clean", *POSITION_KEYS], ["src_pos"])
    )
    cases, metrics = materialize_with_metrics(
        _build_linking_cases(labels, stations), n_known=F.count("answer")
    )
    n_buckets = metrics["n_known"] // max_examples + 1
    is_selected = F.isnull("answer") | (F.xxhash64("gare_depart") % n_buckets == 0)
    cases = store(
        cases.filter(is_selected).join(
            _neighbour_centroids(records, cases), "gare_depart", "left"
        )
    )
    examples = _with_negative_samples(
        cases.dropna(subset="answer"), metrics["n_known"] // n_buckets
    )

    (candidates, name_logit), location_logit = run_concurrently(
        records.sparkSession,
        [
            lambda: _fit_name_model(cases, examples, stations),
            lambda: _fit_location_model(examples),
        ],
    )
    fitted_flags = {
        "names_learnt": name_logit is not None,
        "places_learnt": location_logit is not None,
    }
    logit = (
        10 * (F.col("features")[0] - _MIN_SIMILARITY)
        if name_logit is None
        else name_logit
    )
    odds = F.exp(
        logit
        if location_logit is None
        else logit + F.coalesce(location_logit, F.lit(0.0))
    )
    sort_key = F.struct(
        -odds, F.isnull("entry.latitude"), "remoteness", "entry.src_pos"
    )
    best_matches = (
        candidates.filter("label IS NULL")
        .groupBy("gare_depart")
        .agg(
            F.min_by("entry", sort_key).alias("entry"),
            F.count("*").alias("n_candidates"),
            (F.max(odds) / (1 + F.sum(odds))).alias("confidence"),
        )
    )
    linked = cases.dropna(subset="problem").join(best_matches, "gare_depart", "left")
    linked = linked.select(
        "gare_depart", "problem", "n_candidates", "entry.*", "confidence"
    )
    return linked.fillna(0, "n_candidates").withColumns(
        {n: F.lit(v) for n, v in fitted_flags.items()}
    )


def _with_negative_samples(examples: DataFrame, n_examples: int) -> DataFrame:
    """Add a negative sample as ``stranger``: another example's name and position, chosen by hash."""
    bucket = F.pmod(F.hash("gare_depart"), F.lit(n_examples // _NEGATIVE_POOL_SIZE + 1))
    bucket_window = Window.partitionBy(bucket).orderBy(F.md5("gare_depart"))
    return examples.withColumn(
        "stranger", F.lead(F.struct("sought", "xyz")).over(bucket_window)
    )


def _fit_name_model(
    cases: DataFrame, examples: DataFrame, stations: DataFrame
) -> tuple[DataFrame, Column | None]:
    """Return the candidates for all cases and the name model's log odds (None if not fitted)."""
    halves_sql = "left(sought, length(sought) DIV 2), substring(stranger.sought, length(sought) DIV 2)"
    spliced = examples.select(F.expr(f"trim(concat({halves_sql})) AS sought"))
    negatives = spliced.join(stations, F.col("sought") == F.col("gare_clean"), "anti")
    is_match = F.col("src_pos").eqNullSafe(F.col("answer")) | F.expr(
        "sought = gare_clean"
    )
    candidates, metrics = materialize_with_metrics(
        _candidates(union_by_name([cases, negatives]), stations).select(
            "gare_depart",
            F.struct("src_pos", "nom_gare", *POSITION_KEYS).alias("entry"),
            F.array(_name_similarity_features()).alias("features"),
            _log_distance(F.array(cartesian_km())),
            F.when(F.isnull("problem"), is_match.cast("double")).alias("label"),
        ),
        has_both_classes=F.min("label") < F.max("label"),
    )
    train = candidates.dropna(subset="label")
    return candidates, fit_log_odds(train) if metrics["has_both_classes"] else None


def _fit_location_model(examples: DataFrame) -> Column | None:
    """Fit the log odds of a true match over a same-name entry, given distance to the neighbours."""
    pairs = examples.filter("centre IS NOT NULL AND stranger.xyz != xyz")
    train = pairs.selectExpr(
        "centre", "stack(2, 1D, xyz, 0D, stranger.xyz) AS (label, place)"
    )
    train = train.select("label", _log_distance(F.col("place")))
    train, metrics = materialize_with_metrics(train, size=F.count("*"))
    return (
        fit_log_odds(train, features="remoteness", falling=True)
        if metrics["size"]
        else None
    )


def _log_distance(xyz: Column) -> Column:
    """Return the location model's only feature: log1p of the distance from ``centre``."""
    offsets = [xyz[axis] - F.col("centre")[axis] for axis in range(3)]
    return F.array(F.log1p(F.sqrt(sum(offset * offset for offset in offsets)))).alias(
        "remoteness"
    )


def _build_linking_cases(labels: DataFrame, stations: DataFrame) -> DataFrame:
    """Return labels with a query name (``sought``) and a known match (``answer``) or ``problem``."""
    stations_by_key = stations.groupBy("gare_clean").agg(
        F.count("latitude").alias("n_positions"),
        F.min_by("src_pos", "latitude").alias("src_pos"),
        F.min_by(F.array(cartesian_km()), "latitude").alias("xyz"),
    )
    key = F.col("gare_clean")
    n_positions = F.col("n_positions")
    is_resolved = n_positions == 1
    train_name = F.when(
        F.col("is_aliased"), normalize_name(F.col("gare_depart"))
    ).otherwise(_perturb_key(key))
    problem = F.when(n_positions.isNull(), "unmatched").when(
        n_positions > 1, "ambiguous"
    )
    cases = labels.join(allow_skew_split(stations_by_key), "gare_clean", "left").select(
        "gare_depart",
        F.when(is_resolved, train_name).otherwise(key).alias("sought"),
        F.when(is_resolved, F.col("src_pos")).alias("answer"),
        F.when(is_resolved, F.col("xyz")).alias("xyz"),
        problem.alias("problem"),
    )
    return cases.dropna(how="all", subset=["answer", "problem"])


def _perturb_key(key: Column) -> Column:
    """Pick a variant of the key by hash: longest word only, misspelt, suffixed or unchanged."""
    words_with_length = F.transform(
        words(key), lambda word: F.struct(F.length(word), word.alias("word"))
    )
    variants = F.array(
        F.array_max(words_with_length)["word"],
        F.regexp_replace(key, r"(?<=\w{4})\w(?=\w\z)", ""),
        F.concat(key, F.lit(" VILLE")),
        key,
    )
    return F.coalesce(F.get(variants, F.pmod(F.hash(key), F.size(variants))), key)


def _candidates(cases: DataFrame, stations: DataFrame) -> DataFrame:
    def build_token_sets(tokens: Column) -> list[DataFrame]:
        join_inputs = [cases.select("sought"), stations.select("gare_clean")]
        return [
            df.toDF("key").distinct().withColumn("tokens", tokens) for df in join_inputs
        ]

    key = F.col("key")
    similar_pairs, contained_pairs = run_concurrently(
        cases.sparkSession,
        [
            lambda: similarity_join(*build_token_sets(trigrams(key)), _MIN_SIMILARITY),
            lambda: containment_join(*build_token_sets(words(key))),
        ],
    )
    pairs = (
        similar_pairs.drop("similarity")
        .union(contained_pairs)
        .distinct()
        .toDF("sought", "gare_clean")
    )
    return cases.join(pairs, "sought").join(stations, "gare_clean")


def _neighbour_centroids(records: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute the centroid (``centre``) of the resolved stations sharing a route with each label.

    Neighbours are weighted by inverse squared journey time, because a nearby station is a better
    indicator of location than a distant hub.
    """
    minutes = F.expr(
        f"coalesce(avg(journey_min) FILTER (WHERE journey_min > 0), {_DEFAULT_JOURNEY_MINUTES})"
    )
    routes = records.filter("gare_depart != gare_arrivee").groupBy(ROUTE_KEYS)
    routes = routes.agg((minutes**-2).alias("weight"))
    symmetrize_sql = (
        "stack(2, gare_depart, gare_arrivee, gare_arrivee, gare_depart) AS (src, dst)"
    )
    edges = routes.selectExpr(symmetrize_sql, "weight")
    resolved = cases.dropna(subset="answer").select(
        F.col("gare_depart").alias("dst"), "xyz"
    )
    centroid = F.array(
        [F.expr(f"sum(xyz[{axis}] * weight) / sum(weight)") for axis in range(3)]
    )
    neighbours = lookup_join(edges, resolved, ["dst"], "inner")
    return neighbours.groupBy(F.col("src").alias("gare_depart")).agg(
        centroid.alias("centre")
    )


def _name_similarity_features() -> list[Column]:
    query = F.col("sought")
    candidate = F.col("gare_clean")
    trigram_sets = trigrams(query), trigrams(candidate)
    n_shared = F.size(F.array_intersect(*trigram_sets))
    features = [
        jaccard(*trigram_sets),
        F.try_divide(n_shared, F.size(trigram_sets[0])),
        F.try_divide(n_shared, F.size(trigram_sets[1])),
        F.try_divide(
            F.levenshtein(query, candidate), F.length(query) + F.length(candidate)
        ),
        jaccard(words(query), words(candidate)),
    ]
    return [F.coalesce(feature, F.lit(0.0)) for feature in features]


def label_match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most likely catalogue entry for each unmatched or ambiguous departure label."""
    records = load_records(spark, folder)
    labels = load_labels(spark, folder)
    return link_labels(records, labels, load_entries(spark, folder))
