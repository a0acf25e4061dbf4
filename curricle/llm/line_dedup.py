"""Line-level deduplication: remove boilerplate lines that occur in many documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    xxhash64,
)

from curricle.llm.texts import (
    WHITE_SPACE,
    join_document_results,
    keyed_texts,
    text_or_empty,
)
from curricle.operators.joins import skew_aware_join
from curricle.session import materialize_as_parquet


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    keep_last: bool = True,
) -> DataFrame:
    """Remove common lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

    Lines are normalized for comparison by trimming whitespace and lowercasing A-Z. A normalized line is common if it
    has at least `min_length` code points and occurs under at least `min_documents` distinct ids. With `keep_last`, it
    is retained under the largest of those ids, so that no content is removed from the corpus entirely.

    A null or empty text counts as one empty line. Rows with the same id count once towards the threshold, whether or
    not they are duplicates; null ids sort first. Only 128-bit line hashes are counted, and each text is shuffled once.
    """
    lines = materialize_as_parquet(_hash_lines(docs, min_length), "lines")
    line_doc_ids = lines.select("high", "low", "document.doc_id").distinct()
    common_lines = (
        line_doc_ids.groupBy("high", "low")
        .agg(count("*").alias("holders"), F.max("doc_id").alias("last_holder"))
        .where(col("holders") >= min_documents)
    )
    lines_to_drop = skew_aware_join(
        lines, common_lines.hint("merge"), ["high", "low"], "inner"
    )
    if keep_last:
        lines_to_drop = lines_to_drop.where(
            ~col("document.doc_id").eqNullSafe(col("last_holder"))
        )
    # Temporarily store the positions in the `n_dropped` output column to avoid a name collision with retained columns.
    joined = join_document_results(
        docs,
        lines_to_drop.groupBy("document").agg(
            collect_set("position").alias("n_dropped")
        ),
    )
    return _reassemble_text(
        joined.withColumn("text", split(text_or_empty(), "\n")),
        coalesce("n_dropped", array()),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lines = keyed_texts(docs).select(
        "document", posexplode(split(lowercased, "\n")).alias("position", "line")
    )
    key = btrim("line", lit(WHITE_SPACE))
    return lines.where(length(key) >= min_length).select(
        "document",
        "position",
        xxhash64(key).alias("high"),
        xxhash64(lit(1), key).alias("low"),
    )


def _reassemble_text(split_docs: DataFrame, dropped_positions: Column) -> DataFrame:
    lines = col("text")
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    return split_docs.withColumns(
        {
            "text": array_join(
                transform(retained_positions, lambda position: get(lines, position)),
                "\n",
            ),
            "n_lines": size(lines).cast("long"),
            "n_dropped": size(dropped_positions).cast("long"),
        }
    )
