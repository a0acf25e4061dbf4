"""Queries that run each operator with production settings on the tables in a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, ...), `labels.parquet` (doc_id, quality, toxic) and
`benchmark.parquet` (item_id, text). Large outputs such as texts and token IDs are reported as digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from curricle.llm import (
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    lm_scoring,
    packing,
    pii,
    substring_dedup,
    tokenizing,
    toxicity,
)
from curricle.llm.pii_labelers import PII_KINDS
from curricle.llm.texts import text_or_empty

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_reference_sql(name: str) -> str:
    """Read a query's independent DuckDB reference implementation from the `.sql` file next to this module."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def score_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score `docs` with a classifier chain (low quality, then toxicity) trained on the labeled data in `data_dir`."""
    spark = docs.sparkSession
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - col("quality")).alias("low_quality"), "toxic"
    )
    chain = toxicity.train_chain(
        read_table(spark, data_dir, "documents"), labels, ["low_quality", "toxic"]
    )
    return toxicity.score_categories(docs, chain)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.split_at_last_sentence(
        read_table(spark, data_dir, "benchmark")
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenize and pack `docs`, returning one row per piece.

    Token IDs are replaced by their checksum unless `with_ids` is set. `tokenizer_dir` defaults to `$TOKENIZER_DIR`.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenizing.tokenize(docs, tokenizer_path, SEQUENCE_TOKENS)
    if not with_ids:
        pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces, packing.PackingConfig(tokens=SEQUENCE_TOKENS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and low-quality probabilities, and whether it is flagged as toxic."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), data_dir)
    is_toxic = col("toxic_score") >= TOXICITY_THRESHOLD
    return scored.select(
        "doc_id", is_toxic.alias("is_toxic"), "toxic_score", "low_quality_score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matched items with their overlap."""
    annotated = decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_benchmark_items(spark, data_dir)
    )
    num_leaks = size("leaks").cast("long")
    return annotated.select(
        "doc_id",
        (num_leaks > 0).alias("contaminated"),
        num_leaks.alias("n_items"),
        "leaks",
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and connected component at a Jaccard threshold of 0.85."""
    config = jaccard_join.JaccardJoinConfig(shingle_words=4, threshold=0.85)
    components = jaccard_join.link_documents(
        read_table(spark, data_dir, "documents"), config
    )
    return components.select("doc_id", "n_shingles", "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: per-kind counts and a digest of the `certain` spans, plus all spans as a string."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS if kind.certain),
        sha2(serialize_spans(F.filter("spans", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-tree and unigram models, with a 10% holdout."""
    held_out = _is_held_out(10)
    scored = lm_scoring.score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    ]
    return scored.select("doc_id", held_out.alias("held_out"), *metric_cols)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all repeated 200-byte substrings, including their first occurrence."""
    deduplicated = substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_length=200, keep_first=False
    )
    num_bytes = octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after line deduplication. Lines in three or more documents stay only in the last."""
    deduplicated = line_dedup.drop_common_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5)
    predicted = language_id.identify_language(
        docs, language_id.train_language_model(docs.where(~held_out))
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _is_held_out(num_folds: int) -> Column:
    """Hold out about one in `num_folds` documents by a checksum of `doc_id`. Null IDs are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0, lit(False)
    )
