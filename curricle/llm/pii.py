"""Detect PII with weak supervision, using only built-in Spark functions.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each. Expectation-maximization
estimates each labeler's accuracy per PII kind from their agreement (Dawid and Skene, 1979). The resulting soft
labels train a logistic span classifier (Ratner et al., "Data Programming", 2016). No labeled data is needed.

Votes and shape features have low cardinality. Spark counts their combinations over the whole corpus, and both
models are fitted to that table. The number of kinds, labelers and features bounds it at about 41,000 rows.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from curricle.llm.arrays import sigmoid
from curricle.llm.pii_labelers import (
    PII_KINDS,
    PiiKind,
    by_kind,
    shape_features,
    is_valid_candidate,
    votes,
)
from curricle.llm.texts import join_document_results, keyed_texts
from curricle.session import materialize_as_parquet

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean, probability: double>>"

_CONTEXT_LENGTH = 40
# Priors for labeler accuracy and the PII rate among candidates, each weighted by a pseudo-count. The rate is
# capped so that no kind is classified as PII on its base rate alone.
_PRIOR_ACCURACY = 0.85
_PRIOR_SHARE = 0.3
_PRIOR_WEIGHT = 20
_MAX_SHARE = 0.4
_EM_STEPS, _NEWTON_STEPS, _RIDGE = 100, 30, 1.0


@dataclass(frozen=True)
class SpanModel:
    """Fitted parameters for one PII kind: labeler accuracies and the classifier's bias and weights."""

    accuracies: dict[str, float]
    bias: float
    weights: dict[str, float]

    def probability(self) -> Column:
        return 1 / (
            1
            + exp(
                -sum(
                    (col(name) * weight for name, weight in self.weights.items()),
                    lit(self.bias),
                )
            )
        )


def detect_pii(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add PII `spans` to `docs`, sorted in `PII_KINDS` order and then by start, with half-open code point offsets.

    Valid email addresses, IP addresses, card numbers and international phone numbers are `certain` and always
    reported. Other valid candidates are included if the classifier's `probability` is at least `threshold` and they
    do not overlap a certain span. A null or empty text has no spans. Duplicate rows count once in training.
    """
    candidates = materialize_as_parquet(label_candidates(docs), "candidates")
    models = fit_span_models(candidates)
    scored = candidates.withColumn(
        "probability", by_kind(lambda kind: models[kind.name].probability())
    )
    is_predicted_pii = col("eligible") & (col("probability") >= threshold)
    span_struct = struct("kind", "start", "end", "certain", "probability")
    sorted_spans = sort_array(collect_list(span_struct))
    kind_names = lit([kind.name for kind in PII_KINDS])
    named_spans = transform(
        sorted_spans, lambda span: span.withField("kind", get(kind_names, span.kind))
    )
    annotated = join_document_results(
        docs,
        scored.where(col("certain") | is_predicted_pii)
        .groupBy("document")
        .agg(named_spans.alias("spans")),
    )
    return annotated.withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the `spans` in `text` with a `<kind>` placeholder. Requires no shuffle.

    Overlapping spans are merged into one placeholder with the kind of the earliest span. Ties go to the longer span,
    then to the kind that sorts first. A null text stays null, and null or empty `spans` leave the text unchanged.
    """
    keyed = transform(
        spans,
        lambda span: struct(span.start.alias("start"), -span.end, span.alias("span")),
    )
    sorted_spans = sort_array(keyed)["span"]
    ends = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))

    def redact(doc: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            """Return the preceding text and a placeholder if all earlier spans end by this span's start, else null."""
            last_end = get(doc.ends, index)
            gap = F.slice(
                doc.characters,
                (last_end + 1).cast("int"),
                (span.start - last_end).cast("int"),
            )
            return when(
                span.start >= last_end,
                concat(array_join(gap, ""), lit("<"), span.kind, lit(">")),
            )

        return concat(
            array_join(transform(sorted_spans, render_segment), ""),
            substr(text, array_max(doc.ends) + 1),
        )

    # Split the text once and slice the array, since a substring per span would rescan the text from the start.
    redacted = transform(
        array(struct(split(text, "").alias("characters"), ends.alias("ends"))), redact
    )[0]
    return when(array_size(spans) > 0, redacted).otherwise(text)


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per document and candidate span, with votes, shape features and `certain`/`eligible` flags."""
    extracted = array_compact(
        array(
            *(
                _extract_matches(kind_index, kind)
                for kind_index, kind in enumerate(PII_KINDS)
            )
        )
    )
    per_kind = keyed_texts(docs).select("document", inline(extracted))

    def add_context(value: Column, index: Column) -> Column:
        return struct(
            index.alias("place"),
            value.alias("value"),
            length(get("gaps", index)).alias("gap"),
            right(get("gaps", index), lit(_CONTEXT_LENGTH)).alias("before"),
            left(get("gaps", index + 1), lit(1)).alias("after"),
        )

    matches = per_kind.select(
        "document", "kind", inline(transform("values", add_context))
    ).distinct()
    cumulative_window = Window.partitionBy("document", "kind").orderBy("place")
    spans = (
        matches.repartition("document")
        .withColumns(
            {
                "end": F.sum(col("gap") + length("value")).over(cumulative_window),
                "valid": is_valid_candidate(),
            }
        )
        .withColumn("start", col("end") - length("value"))
    )
    is_valid = coalesce("valid", lit(True))
    spans = spans.withColumn(
        "certain", is_valid & by_kind(lambda kind: lit(kind.certain))
    )
    feature_cols = (
        column.alias(name) for name, column in (votes() | shape_features()).items()
    )
    is_eligible = (is_valid & ~_overlaps_certain_span()).alias("eligible")
    return spans.select(
        "document", "kind", "start", "end", "certain", is_eligible, *feature_cols
    )


def fit_span_models(candidates: DataFrame) -> dict[str, SpanModel]:
    """Fit one model per PII kind. Kinds with no candidates fall back to the priors."""
    labelers = list(votes())
    features = [*votes(), *shape_features()]
    combinations = candidates.groupBy("kind", *features).count()
    table = np.array(sorted(combinations.collect()), float).reshape(
        -1, len(combinations.columns)
    )
    models = {}
    for kind_index, kind in enumerate(PII_KINDS):
        rows = table[table[:, 0] == kind_index]
        inputs = np.column_stack([np.ones(len(rows)), rows[:, 1:-1]])
        counts = rows[:, -1]
        pii_rate, accuracies, soft_labels = estimate_labeler_accuracies(
            rows[:, 1 : 1 + len(labelers)], counts
        )
        prior_mean = np.concatenate(
            [
                [_logit(pii_rate)],
                _logit(accuracies),
                np.zeros(len(features) - len(labelers)),
            ]
        )
        bias, *weights = _fit_logistic(inputs, soft_labels, counts, prior_mean).tolist()
        models[kind.name] = SpanModel(
            dict(zip(labelers, accuracies.tolist())), bias, dict(zip(features, weights))
        )
    return models


def estimate_labeler_accuracies(
    vote_matrix: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Estimate the PII rate, each labeler's accuracy and each vote combination's PII probability with EM.

    `vote_matrix` has one row per combination of votes, and `counts` holds their frequencies. A single vote cannot
    be cross-checked, so only combinations with two or more votes contribute to the accuracy estimates.
    """
    pii_rate = _PRIOR_SHARE
    accuracies = np.full(vote_matrix.shape[1], _PRIOR_ACCURACY)
    weights = counts * (np.count_nonzero(vote_matrix, axis=1) > 1)
    for _ in range(_EM_STEPS):
        posterior = sigmoid(_logit(pii_rate) + vote_matrix @ _logit(accuracies))
        correct_votes = (weights * posterior) @ (vote_matrix > 0) + (
            weights * (1 - posterior)
        ) @ (vote_matrix < 0)
        accuracies = (correct_votes + _PRIOR_ACCURACY * _PRIOR_WEIGHT) / (
            weights @ (vote_matrix != 0) + _PRIOR_WEIGHT
        )
        pii_rate = min(
            (weights @ posterior + _PRIOR_SHARE * _PRIOR_WEIGHT)
            / (weights.sum() + _PRIOR_WEIGHT),
            _MAX_SHARE,
        )
    return (
        pii_rate,
        accuracies,
        sigmoid(_logit(pii_rate) + vote_matrix @ _logit(accuracies)),
    )


def _fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior_mean: np.ndarray
) -> np.ndarray:
    """Run Newton's method from `prior_mean`, regularizing towards it so that unseen votes keep their prior weights."""
    weights = prior_mean.copy()
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (predicted - targets)) + _RIDGE * (
            weights - prior_mean
        )
        hessian = inputs.T * (
            counts * predicted * (1 - predicted)
        ) @ inputs + _RIDGE * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _extract_matches(kind_index: int, kind: PiiKind) -> Column:
    """Extract matches and the gaps between them (used for offsets); null if the `trace` prefilter does not match."""
    values = regexp_extract_all("text", lit(kind.pattern), 0).alias("values")
    matches = struct(
        lit(kind_index).alias("kind"), values, split("text", kind.pattern).alias("gaps")
    )
    return when(col("text").rlike(kind.trace), matches)


def _overlaps_certain_span() -> Column:
    doc_window = Window.partitionBy("document")
    max_end = F.max(when(col("certain"), col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(when(col("certain"), col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    return coalesce(max_end > col("start"), lit(False)) | coalesce(
        next_start < col("end"), lit(False)
    )


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
