"""Score texts with language models trained on the corpus: context-tree weighting (CTW) and a unigram baseline.

Both use exact counts over all training rows, with no pruning. A model is a distributed table with a score for
each feature that occurs in the corpus, and a text's score is the sum over its features.

CTW follows Willems, Shtarkov and Tjalkens (1995). Each byte is decomposed into eight binary decisions. Each
decision, identified by the preceding bits of the byte, has a tree over the preceding bytes, most recent first. A
node is encoded as `context << 8 | decision`, so dropping its highest byte gives its parent.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    getbit,
    greatest,
    inline,
    lit,
    log,
    log10,
    log1p,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from curricle.llm.arrays import Ragged, count_by_key
from curricle.llm.counting import Counts, count_features, sum_over_features
from curricle.llm.texts import join_document_results, text_or_empty, word_hashes
from curricle.session import materialize_as_parquet

# This byte never occurs in UTF-8, so it serves as both the initial context padding and the end-of-text marker.
BOUNDARY_BYTE = 0xFF
MAX_DEPTH = 6
MAX_BROADCAST_ROWS = 1 << 20

_END_TOKEN = 0


def score_texts(docs: DataFrame, is_train: Column, depth: int = 4) -> DataFrame:
    """Add the columns from `context_tree_scores` and `unigram_scores` to `docs`."""
    scores = context_tree_scores(docs, is_train, depth).join(
        unigram_scores(docs, is_train).hint("merge"), "document"
    )
    return join_document_results(docs, scores)


def context_tree_scores(
    docs: DataFrame,
    is_train: Column,
    depth: int = 4,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the log10 probability (`score`) and `bits_per_byte` per `document`, both including the end marker.

    The trees are `depth` bytes deep. They are trained on the rows where `is_train` is true, duplicates included,
    and stay fixed during scoring. A null or empty text is scored on its end marker alone. With no training data,
    each byte costs 8 bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must lie between 0 and {MAX_DEPTH}")
    extract_ngrams = partial(_byte_ngrams, depth)
    ngram_counts = _build_feature_counts(docs, is_train, extract_ngrams)
    decisions = _explode_bit_decisions(ngram_counts)
    leaf_probs = _mix_path_probabilities(_compute_node_weights(decisions, depth))
    bit_prob = when(col("bit") == 1, col("one")).otherwise(col("zero"))
    by_ngram = decisions.join(leaf_probs.hint("merge"), "node").groupBy("key", "count")
    ngram_scores = materialize_as_parquet(
        by_ngram.agg(F.sum(log10(bit_prob)).alias("score")), "gram-scores"
    )
    doc_scores = sum_over_features(
        docs, extract_ngrams, ngram_scores, max_broadcast_rows
    )
    bits = -col("score") * math.log2(10)
    return doc_scores.select(
        "document", "score", (bits / col("features")).alias("bits_per_byte")
    )


def unigram_scores(
    docs: DataFrame,
    is_train: Column,
    smoothing: float = 0.1,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the log10 probability (`base_score`), `n_tokens`, `n_known` and total `train_tokens` per `document`.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Words are identified by
    63-bit hashes. Counts come from the rows where `is_train` is true. Additive `smoothing` is applied to every
    vocabulary token and to a single unknown token.
    """
    word_counts = _build_feature_counts(docs, is_train, _word_tokens)
    train_count = col("learned")
    total, vocab_size = word_counts.agg(
        coalesce(F.sum(train_count), lit(0)), count_if(train_count > 0)
    ).first()
    score = log10((train_count + smoothing) / (total + smoothing * (vocab_size + 1)))
    word_scores = word_counts.select(
        "key",
        "count",
        (train_count > 0).cast("double").alias("known"),
        score.alias("base_score"),
    )
    return sum_over_features(
        docs, _word_tokens, word_scores, max_broadcast_rows
    ).select(
        "document",
        col("features").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(total).cast("long").alias("train_tokens"),
        "base_score",
    )


def _word_tokens(texts: pa.Array) -> Ragged:
    words = word_hashes(texts)
    return words.with_values(words.values >> 1).padded(_END_TOKEN, after=1)


def _byte_ngrams(depth: int, texts: pa.Array) -> Ragged:
    """Encode each byte and end marker as an integer, with the symbol in the lowest byte and its context above it."""
    raw = Ragged.from_bytes(texts)
    padded = raw.padded(BOUNDARY_BYTE, before=depth, after=1)
    windows = np.ndarray(
        len(padded.values), ">u8", padded.values.tobytes() + bytes(7), strides=1
    )
    in_bounds = np.ones(len(windows), bool)
    in_bounds[(padded.offsets[1:, None] - np.arange(1, depth + 1)).ravel()] = False
    return Ragged(
        (windows >> 8 * (7 - depth))[in_bounds], raw.offsets + np.arange(len(raw) + 1)
    )


def _build_feature_counts(
    docs: DataFrame, is_train: Column, extract_features: Callable[[pa.Array], Ragged]
) -> DataFrame:
    """Count each feature `key` over all rows (`count`) and over the training rows (`learned`)."""

    def count_batch(batch: pa.RecordBatch) -> Counts:
        features = extract_features(batch["text"])
        return count_by_key(
            features.values << 1
            | np.repeat(batch["learn"].to_numpy().astype(np.uint8), features.sizes)
        )

    inputs = docs.select(
        coalesce(is_train, lit(False)).cast("byte").alias("learn"), text_or_empty()
    )
    packed_key, count = col("key"), col("count")
    unpacked = count_features(inputs, count_batch).select(
        shiftrightunsigned(packed_key, 1).alias("key"),
        count,
        (packed_key.bitwiseAND(1) * count).alias("learned"),
    )
    return materialize_as_parquet(
        unpacked.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in ("count", "learned"))
        ),
        "counts",
    )


def _explode_bit_decisions(ngram_counts: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows, one per binary decision, with its leaf `node` and observed `bit`."""
    context = col("key").bitwiseAND(~0xFF)
    marked_byte = col("key").bitwiseAND(0xFF) + 0x100

    def build_decision(bit_index: int) -> Column:
        node = context + shiftright(marked_byte, bit_index + 1)
        return struct(node.alias("node"), getbit("key", lit(bit_index)).alias("bit"))

    return ngram_counts.select(
        "key", "count", "learned", inline(array(*map(build_decision, range(8))))
    )


def _compute_node_weights(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return one DataFrame per tree level, roots first, with each node's counts and mixture weight (`own`).

    A node's weighted probability is the mean of its Krichevsky-Trofimov (KT) probability and the product of its
    children's weighted probabilities. `own` is the fraction contributed by the KT term.
    """
    ones = col("learned") * col("bit")
    children = decisions.select(
        "node", (col("learned") - ones).alias("zeros"), ones.alias("ones")
    )
    levels: list[DataFrame] = []
    for level in range(depth, -1, -1):
        totals = [
            F.sum(name).alias(name)
            for name in children.columns
            if name not in ("node", "own")
        ]
        nodes = children.groupBy(_ancestor(level).alias("node")).agg(*totals)
        nodes = nodes.withColumn(
            "estimated", _log_kt_probability(col("zeros"), col("ones"))
        )
        log_kt = col("estimated")
        log_weighted = col("estimated")
        kt_weight = lit(1.0)
        if level < depth:
            log_sum = greatest(log_kt, "weighted") + log1p(
                exp(-F.abs(log_kt - col("weighted")))
            )
            log_weighted = log_sum - math.log(2)
            kt_weight = exp(log_kt - log_sum)
        children = materialize_as_parquet(
            nodes.select(
                "node",
                "zeros",
                "ones",
                log_weighted.alias("weighted"),
                kt_weight.alias("own"),
            ),
            "nodes",
        )
        levels.insert(0, children)
    return levels


def _mix_path_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute the `zero` and `one` probabilities of each leaf `node` by mixing the estimates along its path."""
    initial_cols = {"zero": lit(0.0), "one": lit(0.0), "unspent": lit(1.0)}
    weight = col("unspent") * col("own") / (col("zeros") + col("ones") + 1)
    update_cols = [
        (col("zero") + weight * (col("zeros") + 0.5)).alias("zero"),
        (col("one") + weight * (col("ones") + 0.5)).alias("one"),
        (col("unspent") * (1 - col("own"))).alias("unspent"),
    ]
    mixed = levels[0].withColumns(initial_cols).select("node", *update_cols)
    for parent_depth, nodes in enumerate(levels[1:]):
        parents = mixed.withColumnRenamed("node", "parent").hint("merge")
        mixed = (
            nodes.withColumn("parent", _ancestor(parent_depth))
            .join(parents, "parent")
            .select("node", *update_cols)
        )
    return mixed.drop("unspent")


def _ancestor(depth: int) -> Column:
    """Return a node's ancestor at `depth`. Fan-out is at most 256, so grouping or joining by parent is not skewed."""
    return col("node").bitwiseAND(lit(256 ** (depth + 1) - 1).cast("long"))


def _log_kt_probability(zeros: Column, ones: Column) -> Column:
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at `x + 6` for ten digits of accuracy."""
    z = x + 6
    z_squared = z * z
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * z_squared)) / z_squared) / z_squared
    ) / z
    rising_factorial = math.prod((x + i for i in range(1, 6)), start=x)
    return (
        (z - 0.5) * log(z)
        - z
        + 0.5 * math.log(2 * math.pi)
        + series
        - log(rising_factorial)
    )
