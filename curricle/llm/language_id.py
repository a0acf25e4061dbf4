"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from curricle.llm.arrays import Ragged, sizes_to_offsets, to_struct_array
from curricle.llm.counting import Counts, count_features
from curricle.llm.texts import map_texts, text_or_empty
from curricle.session import broadcast_value

UNDETERMINED = "und"

_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class CharacterNgrams:
    """Feature hasher for lowercased character n-grams of lengths 1 to `longest`, with `2 ** bits` buckets per length."""

    longest: int = 4
    bits: int = 15

    @property
    def buckets(self) -> int:
        return self.longest << self.bits

    def sparse_counts(self, texts: pa.Array) -> Iterator[tuple[Ragged, np.ndarray]]:
        """Yield a sparse matrix for each n-gram length as (bucket indices, counts), with one row per text."""
        lowered = pc.utf8_lower(texts)
        code_points = np.frombuffer(
            "".join(lowered.to_pylist()).encode("utf-32-le"), np.uint32
        )
        padded = Ragged(
            code_points, sizes_to_offsets(pc.utf8_length(lowered).to_numpy())
        ).padded(ord(" "), after=self.longest)
        lookahead = np.append(padded.values, np.full(self.longest, ord(" "), np.uint32))
        # N-grams that start in the padding could span into the next text, so they go to a discarded sentinel bucket.
        padding_indices = (
            padded.offsets[1:, None] - np.arange(1, self.longest + 1)
        ).ravel()
        hashes = np.zeros(len(padded.values), np.uint32)
        for offset in range(self.longest):
            hashes = (
                (hashes ^ hashes >> 15) + lookahead[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
            buckets = hashes >> (32 - self.bits) | offset << self.bits
            buckets[padding_indices] = self.buckets
            distinct_buckets, counts = padded.with_values(buckets).counted()
            is_valid = distinct_buckets.values < self.buckets
            yield distinct_buckets.where(is_valid), counts[is_valid]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    ngrams: CharacterNgrams
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most probable language of each text and its posterior probability."""
        scores = np.tile(self.log_priors[:, None], len(texts))
        for buckets, counts in self.ngrams.sparse_counts(texts):
            columns = buckets.values.astype(np.intp)
            weights = counts.astype(np.float32)
            for lang_index, log_probs in enumerate(self.log_probabilities):
                scores[lang_index] += buckets.with_values(
                    log_probs[columns] * weights
                ).sums()
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        best_lang = pa.array(self.languages).take(scores.argmax(axis=0))
        return to_struct_array(
            lang=pc.if_else(has_letter, best_lang, UNDETERMINED),
            score=pc.if_else(has_letter, posterior, 0.0),
        )


def train_language_model(
    labelled_docs: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the n-gram counts of all rows with a non-null `lang`. Rows are not deduplicated.

    The model stores one float per language and bucket regardless of corpus size: 0.5 MB per language by default.
    Raises ValueError for more than `max_languages` labels, which bounds the data collected and broadcast.
    """
    examples = labelled_docs.select(col("lang").cast("string"), text_or_empty()).where(
        col("lang").isNotNull()
    )
    label_counts = sorted(
        examples.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"Found more than {max_languages} languages; raise max_languages or use fewer buckets"
        )
    languages = [language for language, _ in label_counts]

    def count_ngrams(chunk: pa.RecordBatch) -> Counts:
        lang_offsets = (
            pc.index_in(chunk["lang"], pa.array(languages)).to_numpy().astype(np.int64)
            * ngrams.buckets
        )
        matrices = list(ngrams.sparse_counts(chunk["text"]))
        flat_indices = [
            np.repeat(lang_offsets, buckets.sizes) + buckets.values
            for buckets, _ in matrices
        ]
        return _count_by_cell(
            np.concatenate(flat_indices),
            np.concatenate([counts for _, counts in matrices]),
        )

    feature_counts = count_features(examples, count_ngrams).toArrow()
    counts = np.full((len(languages), ngrams.buckets), smoothing, np.float32)
    counts.ravel()[feature_counts["key"].to_numpy()] += feature_counts[
        "count"
    ].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True, dtype=np.float64)
    doc_counts = np.array([count for _, count in label_counts], float)
    return LanguageModel(
        languages, ngrams, np.log(doc_counts / doc_counts.sum()), np.log(counts)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior probability `score`, based only on each full text. Does not shuffle.

    Returns 'und' with a score of 0 for null texts, texts without letters, and all texts if the model has no languages.
    Ties go to the language that sorts first.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    model_broadcast = broadcast_value(docs.sparkSession, model)
    prediction = map_texts(
        lambda texts: model_broadcast.value.predict(texts),
        "lang string, score double",
        text_or_empty(),
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _count_by_cell(flat_indices: np.ndarray, counts: np.ndarray) -> Counts:
    totals = np.bincount(flat_indices, counts)
    nonzero_indices = np.flatnonzero(totals)
    return nonzero_indices, totals[nonzero_indices].astype(np.int64)
