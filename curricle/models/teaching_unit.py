"""Predict the teaching unit of a discipline from its title and description.

Each term (a word or an unordered skip-gram pair) casts weighted votes for the few units it is associated with. The
top candidates are then reranked using all words in the text, including those common to many units.

Both the number of units and the vocabulary grow with the data, so a dense weight matrix would soon exceed a single
machine's memory. The model is stored as a sparse table instead, and prediction joins against it twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    explode_outer,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    size,
    struct,
    when,
    zip_with,
)

from curricle.functions.json_fields import nested_field, integer_field, text
from curricle.models.quality import report_quality
from curricle.operators.joins import skew_aware_join, never_broadcast
from curricle.operators.nested import with_fields
from curricle.session import materialize
from curricle.warehouse import Table, Warehouse

UNIT_MODEL = Table(
    "models.teaching_unit",
    "term string, unit_id bigint, vote bigint, familiarity bigint",
)

TRAIN, TEST, UNKNOWN = "train", "test", "unknown"

# Hold out 1 in N disciplines for testing.
_HOLDOUT_FOLDS = 5
# A term votes for a unit only if the unit accounts for at least 1/N of its document frequency.
_INFORMATIVE_TERM_RATIO = 20
# Weights are fixed-point integers, so their sums do not depend on the order of addition.
_FIXED_POINT_SCALE = 1_000_000
# A word's familiarity to a unit is log(1 + gain * share), where share is the fraction of the unit's disciplines
# containing the word, smoothed by adding `_UNSEEN_DISCIPLINES` to the denominator.
_FAMILIARITY_GAIN, _UNSEEN_DISCIPLINES = 30, 10
# Implicit in every text. Its single minimal vote makes the largest unit the fallback when no other term votes.
_BIAS_TERM = ""
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_PAIR_DISTANCES = (1, 2, 3)


def run(latest_responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train and save the model, predict a unit for every discipline, and report the holdout accuracy."""
    disciplines = materialize(examples(latest_responses))
    warehouse.replace(UNIT_MODEL, train(disciplines.where(col("role") == TRAIN)))
    predictions = materialize(
        predict_teaching_units(disciplines, warehouse.read(UNIT_MODEL))
    )

    is_correct = col("suggested_unit_id").eqNullSafe(col("unit_id"))
    accuracy, test_count = (
        predictions.where(col("role") == TEST)
        .agg(avg(is_correct.cast("int")), F.count("*"))
        .first()
    )
    report_quality(warehouse, UNIT_MODEL, "accuracy", accuracy, test_count)
    return predictions


def examples(latest_responses: DataFrame) -> DataFrame:
    """Return each discipline's lowercase `words`, its unit label if known, and its dataset split (`role`)."""
    unit_id = nested_field("structural_unit", integer_field("id"))
    parsed = with_fields(
        latest_responses,
        "body",
        title=text("title"),
        description=text("description"),
        unit_id=unit_id,
    )
    split = (
        when(isnull("unit_id"), UNKNOWN)
        .when(col("wp_id") % _HOLDOUT_FOLDS == 0, TEST)
        .otherwise(TRAIN)
    )
    words = regexp_extract_all(
        lower(concat_ws(" ", "title", "description")), lit(_WORD_PATTERN), 0
    )
    return parsed.select("wp_id", "unit_id", split.alias("role"), words.alias("words"))


def train(dataset: DataFrame) -> DataFrame:
    """Compute weights per term and unit: `vote` for informative terms and `familiarity` for single words.

    A vote is the unit's share of the term's document frequency, smoothed to downweight rare terms.
    """
    term_counts = materialize(
        dataset.select("unit_id", explode(_terms()).alias("term"))
        .groupBy("term", "unit_id")
        .count()
    )
    term_totals = term_counts.groupBy("term").agg(F.sum("count").alias("total"))
    unit_sizes = dataset.groupBy("unit_id").agg(F.count("*").alias("size"))
    count, total = col("count"), col("total")
    familiarity = log1p(_FAMILIARITY_GAIN * count / (col("size") + _UNSEEN_DISCIPLINES))
    weights = skew_aware_join(
        skew_aware_join(term_counts, term_totals, "term"), unit_sizes, "unit_id"
    ).select(
        "term",
        "unit_id",
        when(
            count * _INFORMATIVE_TERM_RATIO >= total,
            floor(count * _FIXED_POINT_SCALE / (total + 1)),
        ).alias("vote"),
        when(~col("term").contains(" "), floor(familiarity * _FIXED_POINT_SCALE)).alias(
            "familiarity"
        ),
    )
    largest_unit = unit_sizes.orderBy(desc("size"), "unit_id").limit(1)
    bias_row = largest_unit.select(lit(_BIAS_TERM), "unit_id", lit(1), lit(None))
    return weights.dropna(how="all", subset=["vote", "familiarity"]).union(bias_row)


def predict_teaching_units(dataset: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the best-scoring unit among those with at least half the top vote total. Ties go to the lowest id."""
    terms = dataset.select("wp_id", explode(_terms()).alias("term"))
    votes = never_broadcast(terms).join(model.dropna(subset="vote"), "term")
    vote_totals = votes.groupBy("wp_id", "unit_id").agg(F.sum("vote").alias("votes"))
    # Each term votes for few units, so the window partition size is bounded by the text length.
    top_votes = F.max("votes").over(Window.partitionBy("wp_id"))
    candidates = vote_totals.withColumn("top_votes", top_votes).where(
        2 * col("votes") >= col("top_votes")
    )
    scores = (
        candidates.join(never_broadcast(dataset.select("wp_id", "words")), "wp_id")
        .withColumn("term", explode_outer(array_distinct("words")))
        .join(model.dropna(subset="familiarity"), ["term", "unit_id"], "left")
        .groupBy("wp_id", "unit_id", "votes")
        .agg((col("votes") + coalesce(F.sum("familiarity"), lit(0))).alias("score"))
    )
    best_unit_id = F.min(struct(-col("score"), "unit_id")).unit_id
    predictions = scores.groupBy("wp_id").agg(best_unit_id.alias("suggested_unit_id"))
    fallback_unit_id = (
        model.where(col("term") == _BIAS_TERM).agg(F.min("unit_id")).first()[0]
    )
    suggested_unit_id = coalesce(
        "suggested_unit_id", lit(fallback_unit_id).cast("bigint")
    )
    return (
        dataset.drop("words")
        .join(predictions, "wp_id", "left")
        .withColumn("suggested_unit_id", suggested_unit_id)
    )


def _terms() -> Column:
    def make_pair(left: Column, right: Column) -> Column:
        return when(
            left != right, concat_ws(" ", least(left, right), greatest(left, right))
        )

    pairs = (
        zip_with("words", F.slice("words", distance + 1, size("words")), make_pair)
        for distance in _PAIR_DISTANCES
    )
    return array_distinct(array_compact(concat("words", *pairs)))
