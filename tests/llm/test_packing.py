import os
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from curricle.llm.packing import (
    PackingConfig,
    best_fit,
    pack_pieces,
    assemble_sequences,
)
from curricle.llm.queries import TOKENIZER_FILE, packed_pieces
from curricle.llm.tokenizing import tokenize
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, make_df


def get_tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    edge_case_texts = [
        "it's  I'LL 's",
        "a<|endoftext|>b <|startoftext|>",
        "  a",
        "a " * 63,
        "a " * 64,
    ]
    edge_case_texts += ["ΟΔΟΣ Σ ́a\u0085b\x1c ǅ 한글 하"]
    rows = [*enumerate(edge_case_texts), *make_edge_case_rows()]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = [
            token_ids[start : start + 64] for start in range(0, len(token_ids), 64)
        ]
        expected += [
            (doc_id, index, 64 * index, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    assert to_multiset(
        tokenize(documents(spark, rows), get_tokenizer_path(name), max_tokens=64)
    ) == to_multiset(expected)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_selects_lowest_cost_sequence_within_all_capacities(rule):
    lengths = np.random.default_rng(1).integers(1, 70, 300)
    weights = (1.0, 0.37, 0.61)
    limits, remaining_capacities, expected = (100, 4, 5000), [], {}
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        demand = (lengths[piece], 1, lengths[piece] ** 2)

        def cost(sequence, demand=demand):
            terms = zip(weights, remaining_capacities[sequence], demand, limits)
            return sum(
                w * ((r - d) ** 2 if rule == "norm" else -r * d) / limit**2
                for w, r, d, limit in terms
            )

        candidates = [
            sequence
            for sequence, remaining in enumerate(remaining_capacities)
            if all(r >= d for r, d in zip(remaining, demand))
        ]
        expected[piece] = min(candidates, key=cost, default=len(remaining_capacities))
        remaining_capacities += [limits] * (not candidates)
        remaining_capacities[expected[piece]] = tuple(
            r - d for r, d in zip(remaining_capacities[expected[piece]], demand)
        )
    assignments, _ = best_fit(lengths, PackingConfig(*limits, weights, rule))
    assert dict(enumerate(assignments)) == expected
    assert min(map(min, remaining_capacities)) >= 0


def test_assembled_sequences_preserve_all_pieces(spark):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(200)),
        *make_edge_case_rows(),
    ]
    pieces_df = tokenize(documents(spark, rows), get_tokenizer_path(), max_tokens=128)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "1 AS offset", "2 AS number", "3 AS group"),
        PackingConfig(128, documents=5),
        500,
    )
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(pieces_df)
    assert all(
        sequences_by_id[x.sequence_id].ids[4 * x.offset : 4 * (x.offset + x.length)]
        == x.ids
        for x in packed_rows
    )
    assert sum(len(row.ids) for row in sequences_by_id.values()) == sum(
        len(row.ids) for row in packed_rows
    )
    assert all(
        len(row.ids) <= 4 * 128 and len(row.offsets) <= 5
        for row in sequences_by_id.values()
    )


def test_handles_null_lengths_oversized_pieces_and_empty_input(spark):
    packed_df = pack_pieces(
        make_df(spark, "length int", [(None,), (15,), (10,), (10,)]),
        PackingConfig(tokens=10),
    )
    assert to_multiset(packed_df) == to_multiset(
        [(15, 0, 0), (10, 1, 0), (10, 2, 0), (None, 1, 10)]
    )
    assert (
        pack_pieces(tokenize(documents(spark, []), get_tokenizer_path())).collect()
        == []
    )


def test_packs_sample_contiguously_with_high_utilization(spark, data_dir):
    pieces_by_sequence = defaultdict(list)
    for row in (
        packed_pieces(spark, str(data_dir / "sf0.01")).orderBy("offset").collect()
    ):
        pieces_by_sequence[row.sequence_id].append(row)
    for pieces in pieces_by_sequence.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= 2048
    assert len(pieces_by_sequence) * 2048 < 1.01 * sum(
        piece.length for pieces in pieces_by_sequence.values() for piece in pieces
    )
