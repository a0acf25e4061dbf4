import math
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from curricle.llm.arrays import Ragged
from curricle.llm.bm25 import BlockMaxIndex, bm25_weights
from curricle.llm.decontamination import find_leaks, split_at_last_sentence
from curricle.llm.queries import benchmark_leaks, read_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, make_df

ITEM_SCHEMA = "item_id long, question string, answer string"


def four_grams(text):
    words = text.split()
    return list(zip(words, words[1:], words[2:], words[3:]))


def brute_force_leaks(rows, items):
    for doc_id, text in rows:
        doc_ngrams = set(four_grams(text))
        for item_id, question, answer in items:
            matches = [
                ngram in doc_ngrams for ngram in four_grams(f"{question} {answer}")
            ]
            covered = [
                any(matches[max(i - 3, 0) : i + 1]) for i in range(len(matches) + 3)
            ]
            parts = covered[: len(question.split())], covered[len(question.split()) :]
            longest_run = max(
                (
                    len(list(group)) + 3
                    for is_match, group in groupby(matches)
                    if is_match
                ),
                default=0,
            )
            if longest_run >= min(13, len(covered)) or any(
                sum(part) >= max(8, 0.7 * len(part)) for part in parts
            ):
                yield doc_id, item_id, *(
                    sum(part) / len(part) for part in parts
                ), longest_run


@pytest.mark.parametrize("block_size", [1, 3, 64])
def test_block_max_search_matches_brute_force_bm25(block_size):
    rng = np.random.default_rng(block_size)
    items, queries = (
        [(rng.zipf(1.2, rng.integers(0, 40)) % 300).tolist() for _ in range(90)]
        for _ in range(2)
    )
    doc_freq = Counter(term for item in items for term in set(item))
    avg_length = np.mean([len(item) for item in items])

    def bm25_score(query, item):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / avg_length)
        idf = {
            term: math.log(
                1 + (len(items) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in item
        }
        term_freq = {term: item.count(term) for term in set(item) & set(query)}
        return sum(
            idf[term] * count * 2.2 / (count + length_norm)
            for term, count in term_freq.items()
        )

    thresholds = rng.uniform(2, 12, len(items))
    index = BlockMaxIndex(
        *bm25_weights(Ragged.from_lists(pa.array(items))), thresholds, block_size
    )
    query_terms = Ragged.from_lists(pa.array(queries))
    query_terms = query_terms.with_values(index.term_ids(query_terms.values))
    hits = index.search(query_terms.where(query_terms.values >= 0).distinct())
    scores = {
        (q, i): bm25_score(query, item)
        for q, query in enumerate(queries)
        for i, item in enumerate(items)
    }
    expected = {
        pair: score for pair, score in scores.items() if score >= thresholds[pair[1]]
    }
    assert len(hits.scores) == len(expected) > 100
    assert dict(zip(zip(hits.queries, hits.items), hits.scores)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 6000])
def test_flags_full_edited_and_partial_quotes_but_not_shared_vocabulary(
    spark, max_index_bytes
):
    items = [
        (n, generate_text(100 + n, 30), generate_text(200 + n, 10)) for n in range(20)
    ]
    items += [
        items[0],
        (20, generate_text(120, 400), None),
        (21, "ka lo mi", ""),
        (22, None, None),
    ]
    items += [(None, "only five words in all", None)]
    excerpt = " ".join(generate_text(120, 400).split()[200:213])
    edited_words = [
        word if i % 10 < 9 else "other" for i, word in enumerate(items[2][1].split())
    ]
    rows = [
        (1, f"{generate_text(1, 5000)} {items[0][1].upper()}?\n{items[0][2]}."),
        (2, f"{items[1][1]} {generate_text(2, 500)} {items[3][2]}"),
        (3, " ".join(edited_words)),
        (4, " ".join(sorted(items[4][1].split()))),
        (5, " ".join(items[5][1].split()[:7]) + " ka lo mi"),
        (6, "Only five words, in all!"),
        *(
            (100 + offset, f"{generate_text(3, offset)} {excerpt} x")
            for offset in range(80, 100)
        ),
        *make_edge_case_rows(),
    ]
    result = find_leaks(
        documents(spark, rows),
        make_df(spark, ITEM_SCHEMA, items),
        max_index_bytes=max_index_bytes,
    )
    result = result.select("doc_id", "leaks", "score").collect()
    assert to_multiset((row.doc_id, row.score) for row in result) == to_multiset(
        (doc_id, "theirs") for doc_id, _ in rows
    )
    leaks = [
        (row.doc_id, item_id, *overlaps)
        for row in result
        for item_id, _, *overlaps in row.leaks
    ]
    expected = [
        (1, 0, 1, 1, 40),
        (2, 1, 1, 0, 30),
        (2, 3, 0, 1, 10),
        (3, 2, 0.9, 0, 9),
        (6, None, 1, 0, 5),
    ]
    assert to_multiset(leaks) == to_multiset(
        [*expected, *((doc_id, 20, 13 / 400, 0, 13) for doc_id in range(180, 200))]
    )


@pytest.mark.parametrize("sharing", [11, 40])
def test_flags_every_item_that_shares_a_passage(spark, sharing):
    passage = generate_text(1, 40)
    items = [
        (n, passage if n < sharing else generate_text(100 + n, 40), f"a{n} b{n} c{n}")
        for n in range(120)
    ]
    docs = documents(
        spark, [(1, f"{generate_text(2, 200)} {passage} {generate_text(3, 200)}")]
    )
    leaks = find_leaks(docs, make_df(spark, ITEM_SCHEMA, items)).first().leaks
    assert [(item_id, *overlaps) for item_id, _, *overlaps in leaks] == [
        (n, 1, 0, 40) for n in range(sharing)
    ]


@pytest.mark.parametrize("words_between", [0, 150])
def test_leaks_of_short_parts_of_long_items_match_brute_force(spark, words_between):
    items, rows = [], []
    for n in range(60):
        short_text = generate_text(100 + n, 7 + n // 10)
        long_text = generate_text(200 + n, 60)
        items.append(
            (n, short_text, long_text) if n % 2 else (n, long_text, short_text)
        )
        for quoted_words in (
            short_text.split(),
            short_text.split()[:8],
            short_text.split()[1:],
        ):
            chunks = [
                " ".join(quoted_words[start : start + 4])
                for start in range(0, len(quoted_words), 4)
            ]
            rows.append(
                (
                    len(rows),
                    f"{generate_text(n, 60 + n)} "
                    + f" {generate_text(300 + n, words_between)} ".join(chunks),
                )
            )
    result = find_leaks(
        documents(spark, rows), make_df(spark, ITEM_SCHEMA, items)
    ).collect()
    leaks = [
        (row.doc_id, item_id, *overlaps)
        for row in result
        for item_id, _, *overlaps in row.leaks
    ]
    expected = list(brute_force_leaks(rows, items))
    assert len(leaks) == len(expected) > 100
    assert to_multiset(leaks) == to_multiset(expected)


def test_leak_score_is_max_passage_score(spark):
    rows = [
        (1, f"{generate_text(1, 90)} a b c d e f g h"),
        (2, f"a b c d e {generate_text(2, 200)} e f g h"),
    ]
    result = find_leaks(
        documents(spark, rows),
        make_df(spark, ITEM_SCHEMA, [(1, "a b c d e f g h", "")]),
    ).collect()
    idf = math.log(1 + 0.5 / 1.5)
    assert {row.doc_id: row.leaks[0].score for row in result} == pytest.approx(
        {1: 8 * idf, 2: 5 * idf}
    )


def test_index_sharding_does_not_change_scores(spark):
    items = [
        (n, generate_text(100 + n, 10 + n), generate_text(200 + n, 5))
        for n in range(30)
    ]
    rows = [
        (n, f"{generate_text(n, 50)} {question} {items[-n][1]}")
        for n, question, _ in items
    ]
    docs = documents(spark, [*rows, rows[0], (None, rows[1][1]), (99, None)])

    def collect_leaks(max_index_bytes):
        result = find_leaks(
            docs, make_df(spark, ITEM_SCHEMA, items), max_index_bytes=max_index_bytes
        )
        return to_multiset(
            (row.doc_id, tuple(map(tuple, row.leaks))) for row in result.collect()
        )

    single_index_leaks = collect_leaks(1 << 20)
    assert [doc_id for doc_id, leaks in single_index_leaks if not leaks] == [99]
    assert collect_leaks(6000) == single_index_leaks


def test_handles_empty_tables_and_items_without_words(spark):
    assert (
        find_leaks(
            documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a b c d", "e")])
        ).collect()
        == []
    )
    for items in ([], [(1, None, "?")]):
        assert (
            find_leaks(
                documents(spark, [(1, "a b c d e")]), make_df(spark, ITEM_SCHEMA, items)
            )
            .first()
            .leaks
            == []
        )


def test_splits_off_last_sentence_as_answer(spark):
    benchmark = make_df(
        spark,
        "item_id long, text string",
        [(1, "One. Two?\nThree."), (2, "Alone."), (3, None)],
    )
    expected = [(1, "One. Two?", "Three."), (2, "Alone.", None), (3, "", None)]
    assert to_multiset(split_at_last_sentence(benchmark)) == to_multiset(expected)


def test_finds_all_verbatim_items_in_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    docs, items = (
        read_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    verbatim = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    flagged = {
        (row.doc_id, leak.item_id)
        for row in benchmark_leaks(spark, sample_dir).collect()
        for leak in row.leaks
    }
    assert verbatim and verbatim <= flagged and len(flagged) < 1.2 * len(verbatim)
