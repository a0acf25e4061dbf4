"""Toxicity scoring with a chain of sparse linear classifiers.

Each category has a logistic regression over a text's words and the predicted probabilities of the preceding
categories (Read et al., "Classifier Chains for Multi-label Classification", 2011). Later models are trained on
out-of-fold probabilities, so their weights reflect how well the earlier models perform on unseen text.

Words are weighted by the square root of their length-normalized term frequency. This stops incidental words from
adding up to a false positive in a long text, but a single toxic word among thousands has little effect.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from curricle.llm.arrays import (
    KeyIndex,
    Ragged,
    sizes_to_offsets,
    sigmoid,
    to_struct_array,
    count_by_key,
)
from curricle.llm.texts import (
    WHITE_SPACE_AND_PUNCTUATION,
    map_texts,
    text_or_empty,
    word_hashes,
)
from curricle.session import broadcast_value, materialize_as_parquet

_STEM_BYTES = 5
# Term frequencies are smoothed by adding _EXTRA_WORDS to the text length, then scaled to counts per _TYPICAL_WORDS.
_EXTRA_WORDS, _TYPICAL_WORDS = 100, 400


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for a classifier chain.

    max_examples, max_features: limits on the number of sampled documents and on the sum of their distinct word and
        stem counts. Labelled documents are sampled by id hash. The limits bound the data collected to the driver.
    folds: number of folds for out-of-fold predictions. Identical texts are assigned to the same fold.
    vocabulary: maximum number of features per model, selected by strength of association with its category.
    penalty: L1 regularization strength for those features.
    """

    max_examples: int = 20_000
    max_features: int = 6_000_000
    folds: int = 3
    vocabulary: int = 1_000
    penalty: float = 0.2
    iterations: int = 300


class Sparse(NamedTuple):
    """A CSR-style sparse matrix: `entries` holds each row's column ids and `strengths` the corresponding values."""

    entries: Ragged
    strengths: np.ndarray

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row, given one weight per stored value."""
        return self.entries.with_values(self.strengths * weights).sums()

    def take(self, rows: np.ndarray) -> "Sparse":
        return Sparse(
            self.entries.take(rows),
            self.entries.with_values(self.strengths).take(rows).values,
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """A single-category model: `weights` for `features`, `dense_weights` for the intercept and earlier predictions."""

    features: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray

    def predict(self, text_features: Sparse, dense: np.ndarray) -> np.ndarray:
        weights = np.append(self.weights, 0.0)[
            KeyIndex(self.features).find(text_features.entries.values)
        ]
        return sigmoid(
            text_features.weighted_sums(weights) + dense @ self.dense_weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    links: dict[str, CategoryClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        features = _extract_features(texts)
        dense = np.ones((len(texts), 1))
        scores = {}
        for category, classifier in self.links.items():
            scores[category] = np.where(
                features.entries.sizes > 0, classifier.predict(features, dense), 0.0
            )
            dense = np.column_stack([dense, scores[category]])
        return to_struct_array(**scores)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Train a classifier chain over `categories`, in order. Each category is a 0/1 column of `labels`.

    A null label excludes the document from training for that category. If an id has several labels, the maximum is
    used. Null ids are treated as unlabelled, and duplicate rows count as one example. A category with no positive
    examples scores every document near 0.
    """
    sample = _sample_labelled_documents(docs, labels, categories, config)
    feature_ids, feature_values = (
        Ragged.from_lists(sample[name].combine_chunks()) for name in Sparse._fields
    )
    labels_by_category = {
        name: sample[f"label_{i}"].fill_null(-1).to_numpy()
        for i, name in enumerate(categories)
    }
    folds = sample["text_hash"].to_numpy() % config.folds
    return fit_chain(
        Sparse(feature_ids, feature_values.values), labels_by_category, folds, config
    )


def fit_chain(
    text_features: Sparse,
    labels: dict[str, np.ndarray],
    folds: np.ndarray,
    config: TrainingConfig,
) -> ClassifierChain:
    """Fit the classifiers sequentially on in-memory examples. Labels are 1, 0, or -1 for unknown."""
    feature_index = _FeatureIndex(text_features)
    dense = np.ones((len(folds), 1))
    classifiers = {}
    for category, label in labels.items():
        classifiers[category], _ = feature_index.fit(dense, label, config)
        if len(classifiers) < len(labels):
            out_of_fold = np.zeros(len(label))
            for fold in range(config.folds):
                _, predicted = feature_index.fit(
                    dense, np.where(folds == fold, -1, label), config
                )
                out_of_fold[folds == fold] = predicted[folds == fold]
            dense = np.column_stack([dense, out_of_fold])
    return ClassifierChain(classifiers)


def score_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a `<category>_score` probability column for each category, computed from the full text. Does not shuffle.

    Text that is null or has no words scores 0.
    """
    broadcast_chain = broadcast_value(docs.sparkSession, chain)
    return_type = ", ".join(f"`{category}` double" for category in chain.links)
    scores = map_texts(
        lambda texts: broadcast_chain.value.predict(texts), return_type, text_or_empty()
    )
    return docs.withColumns(
        {f"{category}_score": scores[category] for category in chain.links}
    )


def _sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> pa.Table:
    def extract_feature_lists(chunk: pa.Array) -> pa.Array:
        feature_ids, feature_values = _extract_features(chunk)
        return to_struct_array(
            entries=feature_ids.to_lists(),
            strengths=feature_ids.with_values(feature_values).to_lists(),
        )

    flags = ((col(name).cast("int") > 0).cast("int") for name in categories)
    doc_labels = labels.groupBy("doc_id").agg(
        *(F.max(flag).alias(f"label_{i}") for i, flag in enumerate(flags))
    )
    doc_labels = doc_labels.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id"
    )
    sampled_labels = (
        doc_labels.withColumn("rank", xxhash64("doc_id"))
        .orderBy("rank")
        .limit(config.max_examples)
    )
    texts = docs.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    features = map_texts(
        extract_feature_lists, "entries array<int>, strengths array<float>", col("text")
    )
    columns = {name: features[name] for name in Sparse._fields} | {
        "text_hash": xxhash64("text")
    }
    key_columns = ["rank", "text_hash"]
    examples = (
        texts.withColumns(columns)
        .drop("doc_id", "text")
        .withColumn("size", F.size("entries"))
    )
    examples = materialize_as_parquet(examples.dropDuplicates(key_columns), "examples")

    sizes = examples.select(*key_columns, "size").where(
        col("size") <= config.max_features
    )
    sizes = sizes.orderBy(*key_columns).limit(config.max_examples).toArrow()
    selected_keys = sizes.filter(
        np.cumsum(sizes["size"].to_numpy()) <= config.max_features
    ).select(key_columns)
    selected_keys = docs.sparkSession.createDataFrame(
        selected_keys, examples.select(*key_columns).schema
    )
    return (
        examples.join(broadcast(selected_keys), key_columns)
        .orderBy(*key_columns)
        .toArrow()
    )


def _extract_features(texts: pa.Array) -> Sparse:
    """Extract 32-bit hashed word and stem features from each text. Stems help generalize to unseen word forms."""
    lowercased = pc.utf8_lower(texts)
    words, stems = (
        word_hashes(lowercased, WHITE_SPACE_AND_PUNCTUATION, size)
        for size in (None, _STEM_BYTES)
    )
    hashes = np.column_stack(
        [words.values.astype(np.uint32), ~stems.values.astype(np.uint32)]
    )
    feature_ids, counts = Ragged(
        hashes.ravel().view(np.int32), 2 * words.offsets
    ).counted()
    scale = np.repeat(_TYPICAL_WORDS / (words.sizes + _EXTRA_WORDS), feature_ids.sizes)
    return Sparse(feature_ids, np.sqrt(counts * scale).astype(np.float32))


class _FeatureIndex:
    """An inverted index from each feature that occurs more than once to the examples containing it."""

    def __init__(self, text_features: Sparse):
        keys, counts = count_by_key(text_features.entries.values)
        order = np.argsort(text_features.entries.values, kind="stable")[
            np.repeat(counts > 1, counts)
        ]
        rows = np.repeat(
            np.arange(len(text_features.entries), dtype=np.int32),
            text_features.entries.sizes,
        )
        self._keys = keys[counts > 1]
        self._holders = Sparse(
            Ragged(rows[order], sizes_to_offsets(counts[counts > 1])),
            text_features.strengths[order],
        )

    def fit(
        self, dense: np.ndarray, label: np.ndarray, config: TrainingConfig
    ) -> tuple[CategoryClassifier, np.ndarray]:
        """Fit a classifier on the labelled examples and return it with predicted probabilities for all examples."""
        if not (label == 1).any():
            always_negative_weights = np.append(-30.0, np.zeros(dense.shape[1] - 1))
            return CategoryClassifier(
                self._keys[:0], np.zeros(0), always_negative_weights
            ), np.zeros(len(label))
        top_features = np.argsort(-self._association(label), kind="stable")[
            : config.vocabulary
        ]
        weights, dense_weights, predicted = _fit_logistic_lasso(
            self._holders.take(top_features), dense, label, config
        )
        return (
            CategoryClassifier(
                self._keys[top_features][weights != 0],
                weights[weights != 0],
                dense_weights,
            ),
            predicted,
        )

    def _association(self, label: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of each feature's label counts against the overall class distribution."""
        postings = self._holders.entries
        posting_labels = label.astype(np.int8)[postings.values]
        counts = np.array(
            [postings.with_values(posting_labels == value).sums() for value in (0, 1)]
        )
        class_priors = np.bincount(label[label >= 0], minlength=2) / (label >= 0).sum()
        expected = class_priors[:, None] * counts.sum(axis=0)
        return (counts * np.log((counts + 1e-9) / (expected + 1e-9))).sum(axis=0)


def _fit_logistic_lasso(
    postings: Sparse, dense: np.ndarray, label: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit by accelerated proximal gradient descent. Return sparse weights, dense weights and fitted probabilities."""
    is_labelled = label >= 0
    num_features = len(postings.entries)
    sizes = postings.entries.sizes
    rows = postings.entries.values.astype(np.intp)

    def matvec(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        sparse = np.bincount(
            rows,
            np.repeat(weights[:num_features], sizes) * postings.strengths,
            len(label),
        )
        return sparse + inputs @ weights[num_features:]

    def rmatvec(per_example: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return np.append(
            postings.weighted_sums(per_example[rows]), per_example @ inputs
        )

    # A diagonal upper bound on the Hessian gives a safe step size for each weight.
    weights = lookahead = np.zeros(num_features + dense.shape[1])
    step_sizes = 4 / (
        rmatvec(is_labelled * matvec(weights + 1, np.abs(dense)), np.abs(dense)) + 0.1
    )
    shrinkage = (
        step_sizes * config.penalty * (np.arange(len(step_sizes)) < num_features)
    )
    for iteration in range(config.iterations):
        updated = lookahead - step_sizes * rmatvec(
            is_labelled * (sigmoid(matvec(lookahead, dense)) - label), dense
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return (
        weights[:num_features],
        weights[num_features:],
        sigmoid(matvec(weights, dense)),
    )
