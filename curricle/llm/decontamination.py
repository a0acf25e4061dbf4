"""Detect benchmark contamination in training documents.

Each document is run as a query against a BM25 index of the benchmark items. The query contains only the words in
n-grams that the document shares with any item. Each item's score threshold is a lower bound for a verified match,
so retrieval has no false negatives, even if the matching text is scattered across the document. Retrieved
candidates are then verified by measuring the document's overlap with their question and answer.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    to_json,
    xxhash64,
)

from curricle.llm.arrays import (
    KeyIndex,
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    to_struct_list_array,
    rolling_hashes,
)
from curricle.llm.bm25 import BlockMaxIndex, CollectionStats, bm25_weights
from curricle.llm.texts import (
    WHITE_SPACE_AND_PUNCTUATION,
    join_document_results,
    document_key,
    map_texts,
    text_or_empty,
    word_hashes,
)
from curricle.session import broadcast_value, materialize_as_parquet

LEAKS_TYPE = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double, longest_run: long>>"

_VERIFY_BATCH_WORDS = 1 << 19


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document to a benchmark item. Matching ignores case and ASCII punctuation.

    A word in an item is covered if it is part of a sequence of `ngram` words that also occurs in the document. The
    item counts as leaked if consecutive shared n-grams span `run_words` words or the whole item, or if shared n-grams
    cover at least `min_overlap` of its question or answer and at least `min_words` words of that part.

    A leak's score is the highest BM25 score among the document's passages of `passage_words` words. Passages overlap
    so that every run of `run_words` words fits within one. They affect only scoring, not leak detection.
    """

    passage_words: int = 96
    ngram: int = 4
    run_words: int = 13
    min_overlap: float = 0.7
    min_words: int = 8

    def __post_init__(self) -> None:
        if not self.ngram <= self.run_words <= self.passage_words:
            raise ValueError("Expected ngram <= run_words <= passage_words")

    def words_to_cover(self, word_count: int) -> int:
        """Return the minimum number of covered words needed to match a question or answer of this length."""
        return max(self.min_words, math.ceil(self.min_overlap * word_count))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a `leaks` column listing the verified items, sorted by id, with their best BM25 scores and overlaps.

    `items` must have `item_id`, `question` and `answer` columns. It is sharded into indexes of at most
    `max_index_bytes` of text, which are broadcast one at a time. With a single index the documents are not shuffled.
    A larger benchmark requires one scan of the documents per index and one shuffle. Term statistics are always
    computed over all items, so sharding does not affect the results.

    A null question, answer or text is treated as empty. Items shorter than one n-gram never match, duplicate items
    count once, and an empty question or answer has an overlap of 0. If there are no items, every list is empty.
    """
    items = materialize_as_parquet(_with_words(items), "items")
    doc_freqs = materialize_as_parquet(_terms(items).groupBy("term").count(), "terms")
    totals = items.agg(F.count("*"), F.sum(F.size("words"))).first()

    def broadcast_index(shard: DataFrame) -> Broadcast:
        shard_freqs = doc_freqs.join(_terms(shard).distinct(), "term").toArrow()
        stats = CollectionStats(
            *totals, shard_freqs["term"].to_numpy(), shard_freqs["count"].to_numpy()
        )
        return broadcast_value(
            docs.sparkSession,
            _BenchmarkIndex(shard.drop("words").toArrow(), stats, config),
        )

    shards = list(_shard_items(items, max_index_bytes))
    no_leaks = array().cast(LEAKS_TYPE)
    if len(shards) <= 1:
        return docs.withColumn(
            "leaks",
            sort_array(_search_index(broadcast_index(*shards))) if shards else no_leaks,
        )
    leaks = reduce(
        DataFrame.union,
        (_materialize_leaks(docs, broadcast_index(shard)) for shard in shards),
    )
    joined = join_document_results(
        docs,
        leaks.groupBy("document").agg(sort_array(collect_set("leak")).alias("leaks")),
    )
    return joined.withColumn("leaks", coalesce("leaks", no_leaks))


def split_at_last_sentence(benchmark: DataFrame) -> DataFrame:
    """Split `text` into a `question` and an `answer` (its last sentence). A single sentence becomes the question."""
    text = regexp_replace(coalesce("text", lit("")), r"([.!?])\s+(?=\S)", "$1\n")
    sentences = split(rtrim(text, lit("\n")), "\n")
    question_size = greatest(F.size(sentences) - 1, lit(1))
    question = array_join(F.slice(sentences, 1, question_size), " ")
    return benchmark.select(
        "item_id",
        question.alias("question"),
        get(sentences, question_size).alias("answer"),
    )


def _shard_items(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively bisect the items by hash until each shard fits in `max_bytes` or contains a single item."""
    count, size_bytes = items.agg(
        F.count("*"), F.sum(octet_length("question") + octet_length("answer") + 8)
    ).first()
    if count > 1 and size_bytes > max_bytes:
        in_first_half = xxhash64(lit(depth), to_json(struct("*"))) > 0
        yield from _shard_items(items.where(in_first_half), max_bytes, depth + 1)
        yield from _shard_items(items.where(~in_first_half), max_bytes, depth + 1)
    elif count:
        yield items


def _with_words(items: DataFrame) -> DataFrame:
    text_columns = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("question", "answer")
    )
    words = map_texts(
        lambda texts: _hash_words(texts).to_lists(),
        "array<long>",
        concat_ws(" ", "question", "answer"),
    )
    return (
        items.select(col("item_id").cast("long"), *text_columns)
        .distinct()
        .withColumn("words", words)
    )


def _terms(items: DataFrame) -> DataFrame:
    return items.select(explode(array_distinct("words")).alias("term"))


def _search_index(index: Broadcast) -> Column:
    return map_texts(
        lambda texts: index.value.leaks(texts), LEAKS_TYPE, text_or_empty()
    )


def _materialize_leaks(docs: DataFrame, index: Broadcast) -> DataFrame:
    """Materialize one row per `document` and `leak` found by the index, then destroy the broadcast."""
    leaks = materialize_as_parquet(
        docs.select(document_key(), explode(_search_index(index)).alias("leak")),
        "leaks",
    )
    index.destroy()
    return leaks


def _hash_words(texts: pa.Array) -> Ragged:
    return word_hashes(pc.utf8_lower(texts), WHITE_SPACE_AND_PUNCTUATION)


def _ngrams(words: Ragged, size: int) -> Ragged:
    return words.with_values(rolling_hashes(words.values, size)).heads(
        np.maximum(words.sizes - size + 1, 0)
    )


class _BenchmarkIndex:
    """Index over one shard of benchmark items, used for candidate retrieval and verification."""

    def __init__(self, items: pa.Table, stats: CollectionStats, config: MatchConfig):
        questions = items["question"].combine_chunks()
        answers = items["answer"].combine_chunks()
        words = _hash_words(pc.binary_join_element_wise(questions, answers, " "))
        terms, weights = bm25_weights(words, stats)
        self._ids = items["item_id"].combine_chunks()
        self._matching = config
        self._terms = terms
        self._weights = terms.with_values(weights)
        self._ngrams = _ngrams(words, config.ngram)
        self._question_sizes = _hash_words(questions).sizes
        self._known_ngrams = KeyIndex(np.unique(self._ngrams.values))
        thresholds = [self._threshold(item, words[item]) for item in range(len(words))]
        self._index = BlockMaxIndex(terms, weights, np.array(thresholds))

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        words = _hash_words(texts)
        ngrams = _ngrams(words, self._matching.ngram)
        is_indexed = self._known_ngrams.find(ngrams.values) >= 0
        starts = ngrams.with_values(concat_ranges(words.offsets[:-1], ngrams.sizes))
        rows, items = self._retrieve(words, starts.where(is_indexed))
        ngrams = ngrams.where(is_indexed).distinct()
        row_keys = mix64(np.arange(len(words)))
        doc_ngrams = KeyIndex(ngrams.values ^ np.repeat(row_keys, ngrams.sizes))
        batch_ids = (
            sizes_to_offsets(self._ngrams.sizes[items])[:-1] // _VERIFY_BATCH_WORDS
        )
        verified = []
        for pairs in np.split(np.arange(len(rows)), run_starts(batch_ids)[1:]):
            item_ngrams = self._ngrams.take(items[pairs])
            match_masks = item_ngrams.with_values(
                doc_ngrams.find(
                    item_ngrams.values
                    ^ np.repeat(row_keys[rows[pairs]], item_ngrams.sizes)
                )
                >= 0
            )
            for i in np.flatnonzero(match_masks.sums()):
                if overlaps := self._verify(items[pairs[i]], match_masks[i]):
                    verified.append((pairs[i], *overlaps))
        pair_indices, question_overlap, answer_overlap, longest_run = (
            np.array(verified).reshape(-1, 4).T
        )
        pair_indices = pair_indices.astype(np.int64)
        return to_struct_list_array(
            rows[pair_indices],
            len(words),
            item_id=self._ids.take(items[pair_indices]),
            score=self._best_scores(words, rows[pair_indices], items[pair_indices]),
            question_overlap=question_overlap,
            answer_overlap=answer_overlap,
            longest_run=longest_run.astype(np.int64),
        )

    def _threshold(self, item: int, words: np.ndarray) -> float:
        """Return a lower bound on the score of the covered words in any match that `_verify` accepts."""
        config = self._matching
        if len(words) < config.ngram:
            return np.inf
        # Divide each term's weight among its occurrences so that no subset of words sums to more than its BM25 score.
        term_indices = np.searchsorted(self._terms[item], words)
        word_weights = (self._weights[item] / np.bincount(term_indices))[term_indices]
        min_score = _min_window_sum(word_weights, min(config.run_words, len(words)))
        for part in np.split(word_weights, [self._question_sizes[item]]):
            if (required_words := config.words_to_cover(len(part))) <= len(part):
                min_score = min(min_score, np.sort(part)[:required_words].sum())
        return max(min_score, _min_window_sum(word_weights, config.ngram))

    def _retrieve(self, words: Ragged, starts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Query with the words of the n-grams at `starts` and return sorted candidate (text, item) index pairs."""
        ngram_size = self._matching.ngram
        positions = (starts.values[:, None] + np.arange(ngram_size)).ravel()
        queries = Ragged(
            self._index.term_ids(words.values[positions]), starts.offsets * ngram_size
        )
        hits = self._index.search(queries.where(queries.values >= 0).distinct())
        order = np.lexsort((hits.items, hits.queries))
        return hits.queries[order], hits.items[order]

    def _verify(
        self, item: int, match_mask: np.ndarray
    ) -> tuple[float, float, int] | None:
        """Return the question overlap, answer overlap and longest run, or None if the match is not a leak."""
        config = self._matching
        covered = np.convolve(match_mask, np.ones(config.ngram)) > 0
        parts = np.split(covered, [self._question_sizes[item]])
        overlaps = [part.sum() / max(len(part), 1) for part in parts]
        longest_run = (
            np.diff(np.flatnonzero(~np.pad(match_mask, 1))).max() + config.ngram - 2
        )
        meets_overlap = any(
            part.sum() >= config.words_to_cover(len(part)) for part in parts
        )
        return (
            (*overlaps, longest_run)
            if meets_overlap or longest_run >= min(config.run_words, len(covered))
            else None
        )

    def _best_scores(
        self, words: Ragged, rows: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return the highest passage BM25 score for each (row, item) pair. Expects `rows` in ascending order."""
        scores = np.zeros(len(rows))
        for i, (row, item) in enumerate(zip(rows, items, strict=True)):
            if not i or row != rows[i - 1]:
                terms, passages = _passage_terms(words[row], self._matching)
            starts, ends = (
                np.searchsorted(terms, self._terms[item], side)
                for side in ("left", "right")
            )
            weights = np.repeat(self._weights[item], ends - starts)
            scores[i] = np.bincount(
                passages[concat_ranges(starts, ends - starts)], weights
            ).max()
        return scores


def _min_window_sum(word_weights: np.ndarray, window_size: int) -> float:
    return np.convolve(word_weights, np.ones(window_size), "valid").min()


def _passage_terms(
    words: np.ndarray, config: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms of each passage in a text and their passage indices, sorted by term."""
    width = config.passage_words
    stride = width - config.run_words + 1
    starts = np.arange(0, max(len(words) - width, 0) + stride, stride)
    sizes = np.minimum(width, len(words) - starts)
    passages = Ragged(
        words[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
    ).distinct()
    order = np.argsort(passages.values)
    return passages.values[order], passages.rows[order]
