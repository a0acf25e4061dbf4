"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the `documents`,
`labels` and `benchmark` tables. All stages but the last preserve the input columns, regardless of their names.
Null and empty texts pass every filter and are packed as a single end token. Null ids are treated as regular ids,
the third stage deduplicates identical rows, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, size, struct, when

from curricle.llm import decontamination, jaccard_join, line_dedup, packing, queries
from curricle.session import materialize_as_parquet

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic. Each row is scored independently."""
    scored_df = queries.score_toxicity(_wrap_rows(docs), sf_dir)
    return _unwrap_rows(
        scored_df.where(col("toxic_score") < queries.TOXICITY_THRESHOLD)
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop documents left blank as a result, and update `n_chars` if present."""
    is_modified = col("n_dropped") > 0
    cleaned = line_dedup.drop_common_lines(_wrap_rows(docs)).where(
        ~is_modified | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = when(
            is_modified, F.length("text").cast(docs.schema["n_chars"].dataType)
        ).otherwise(col("row.n_chars"))
        cleaned = cleaned.withColumn("row", col("row").withField("n_chars", length))
    return _unwrap_rows(cleaned)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.JaccardJoinConfig(shingle_words=5, threshold=0.8)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item. Each row is checked independently."""
    checked_df = decontamination.find_leaks(
        _wrap_rows(docs), queries.read_benchmark_items(spark, sf_dir)
    )
    return _unwrap_rows(checked_df.where(size("leaks") == 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its assigned training sequence and position."""
    return queries.pack_documents(docs)


STAGES: list[Stage] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result in the shared directory for the next stage."""
    return _apply_stages(STAGES, spark, sf_dir)


def get_clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the filtered and cleaned documents that `run` passes to the packing stage."""
    return _apply_stages(STAGES[:-1], spark, sf_dir)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training input from the clean documents: token `ids` and chunk `offsets` per `sequence_id`.

    Unlike `run`, which only assigns chunks to sequences, this shuffles every token twice.
    """
    return packing.assemble_sequences(
        queries.pack_documents(get_clean_documents(spark, sf_dir), with_ids=True)
    )


def _apply_stages(stages: list[Stage], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest the input in a `row` struct to avoid collisions with operator columns. `row.text` is a not-null flag."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", isnotnull("text")).alias("row")
    )


def _unwrap_rows(wrapped_df: DataFrame) -> DataFrame:
    row = col("row").withField("text", when(col("row.text"), col("text")))
    return wrapped_df.select(row.alias("row")).select("row.*")
