"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from curricle.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from curricle.llm.texts import WHITE_SPACE, text_chunks, text_or_empty

_WORDS_PER_CALL = 256


def tokenize(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece` (0-based), `start`, `length` and `ids` (little-endian uint32).

    Each document is encoded in full without special tokens, and `eos_token_id` is appended. Documents longer than
    `max_tokens` are split into pieces of that size plus any remainder. Null or empty text yields only `eos_token_id`,
    and duplicate rows yield duplicate pieces. `tokenizer_path` is read on the driver. Does not shuffle.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _encode_by_word
            if _is_whitespace_insensitive(tokenizer)
            else _encode_by_text
        )
        for batch in batches:
            chunks = list(text_chunks([batch]))
            for chunk, ids in zip(
                chunks,
                encode(tokenizer, [chunk["text"] for chunk in chunks]),
                strict=True,
            ):
                yield _split_into_pieces(
                    chunk["doc_id"], ids.padded(eos_token_id, after=1), max_tokens
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: Ragged, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-ids.sizes // max_tokens)
    rows = np.repeat(np.arange(len(ids)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    pieces = Ragged(
        ids.values,
        np.append(ids.offsets[rows] + piece_indices * max_tokens, ids.offsets[-1]),
    )
    return pa.record_batch(
        [
            doc_ids.take(rows),
            piece_indices.astype(np.int32),
            piece_indices * max_tokens,
            pieces.sizes,
            pieces.to_bytes(),
        ],
        ["doc_id", "piece", "start", "length", "ids"],
    )


def _is_whitespace_insensitive(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace acts only as a separator, so that encoding word by word gives the same ids."""
    words = ["Of", "the", "12,", "it's", "(é)", "the"]
    expected_ids = [
        token
        for word in words
        for token in tokenizer.encode(word, add_special_tokens=False).ids
    ]
    probe_texts = (sep + sep.join(words) + sep for sep in [*WHITE_SPACE, WHITE_SPACE])
    return all(
        tokenizer.encode(text, add_special_tokens=False).ids == expected_ids
        for text in probe_texts
    )


def _encode_by_text(tokenizer: Tokenizer, chunks: list[pa.Array]) -> Iterator[Ragged]:
    for texts in chunks:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        yield Ragged(
            np.fromiter(chain.from_iterable(ids), "<u4"),
            sizes_to_offsets([len(row) for row in ids]),
        )


def _encode_by_word(tokenizer: Tokenizer, chunks: list[pa.Array]) -> Iterator[Ragged]:
    """Encode the chunks by tokenizing each distinct word once. Distinct words are about a tenth of the total."""
    if not chunks:
        return
    split_chunks = [pc.ascii_split_whitespace(texts) for texts in chunks]
    words_per_text = [texts.value_lengths().to_numpy() for texts in split_chunks]
    dict_encoded = pa.chunked_array(
        [texts.flatten() for texts in split_chunks]
    ).dictionary_encode()
    del split_chunks
    ids_by_word = _encode_words(tokenizer, dict_encoded.chunks[-1].dictionary)
    for counts, words in zip(words_per_text, dict_encoded.chunks, strict=True):
        ids = ids_by_word.take(words.indices.to_numpy().astype(np.intp))
        yield Ragged(ids.values, ids.offsets[sizes_to_offsets(counts)])


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Ragged:
    """Encode words in batches, mapping tokens back to words by their start offsets."""
    ids, sizes = [], []
    for batch_start, batch_end in pairwise(
        [*range(0, len(words), _WORDS_PER_CALL), len(words)]
    ):
        batch = words[batch_start:batch_end].to_numpy(zero_copy_only=False)
        encoded = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        token_starts = [start for start, _ in encoded.offsets]
        ids.append(np.array(encoded.ids, "<u4"))
        sizes.append(
            np.diff(
                np.searchsorted(
                    token_starts, sizes_to_offsets([len(word) + 1 for word in batch])
                )
            )
        )
    return Ragged(np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes)))
