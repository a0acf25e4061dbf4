"""Test that each pipeline stage is applied to the previous stage's output. The insult is synthetic test data."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from curricle.llm.queries import TOKENIZER_FILE
from curricle.session import materialize_as_parquet
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_arrow_table, to_multiset

FOOTER = "All rights are reserved by nobody."
ITEM = generate_text(500, 30)


def write_tables(folder, docs, labels, benchmark_items):
    pq.write_table(
        make_arrow_table("doc_id long, text string", docs), folder / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id long, quality int, toxic int", labels),
        folder / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id long, text string", benchmark_items),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture
def tables(tmp_path):
    docs = [
        (
            doc_id,
            generate_text(1000 + doc_id, 40 + doc_id) + " dolt" * (doc_id % 5 == 0),
        )
        for doc_id in range(300)
    ]
    return write_tables(
        tmp_path,
        docs,
        [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(300)],
        [(1, ITEM)],
    )


def test_each_stage_removes_expected_documents(spark, tables):
    rows = [
        (1, f"{generate_text(1, 60)} dolt"),
        (2, f"{generate_text(2, 60)}\n{FOOTER}"),
        (3, FOOTER),
        (4, f"{generate_text(4, 60)}\n{FOOTER}"),
        (5, f"{generate_text(2, 60)} more"),
        (6, f"{generate_text(6, 60)} {ITEM}"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", length("text"))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages, [[1], [3], [5, 9004], [6]], strict=True
    ):
        input_df, docs_df = docs_df, materialize_as_parquet(
            stage(spark, docs_df, tables)
        )
        assert docs_df.dtypes == input_df.dtypes
        assert to_multiset(input_df, "doc_id") - to_multiset(
            docs_df, "doc_id"
        ) == to_multiset((doc_id,) for doc_id in removed_ids)
    assert [
        row.doc_id for row in docs_df.where(col("text").contains(FOOTER)).collect()
    ] == [4]
    assert docs_df.where("NOT n_chars <=> length(text)").isEmpty()
    assert set(to_multiset(docs_df, *COLLIDING_COLUMNS)) == {
        ("theirs",) * len(COLLIDING_COLUMNS)
    }
    assert to_multiset(
        pack(spark, docs_df, tables).where("piece = 0"), "doc_id"
    ) == to_multiset(docs_df, "doc_id")


def test_training_sequences_contain_tokens_of_cleaned_texts(spark, tmp_path):
    rows_with_footer = [
        (doc_id, f"{generate_text(doc_id, 60)}\n{FOOTER}") for doc_id in (1, 2, 3)
    ]
    rows = [
        *rows_with_footer,
        (4, generate_text(4, 2000)),
        (5, f"{generate_text(4, 2000)} more"),
        (6, ITEM),
        (7, None),
    ]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = []
    for text in (
        generate_text(1, 60),
        generate_text(2, 60),
        f"{generate_text(3, 60)}\n{FOOTER}",
        generate_text(4, 2000),
        "",
    ):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected += [
            token_ids[start : start + 2048] for start in range(0, len(token_ids), 2048)
        ]
    sequences = corpus_pipeline.build_training_sequences(
        spark, write_tables(tmp_path, rows, [], [(1, ITEM)])
    ).collect()
    pieces = (
        piece.tolist()
        for row in sequences
        for piece in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    )
    assert to_multiset(pieces) == to_multiset(expected)
    assert max(len(row.ids) for row in sequences) == 4 * 2048


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).collect() == []
    )
