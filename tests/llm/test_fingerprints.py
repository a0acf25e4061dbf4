import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from curricle.llm.fingerprints import (
    compare_texts,
    compare_trees,
    fingerprint,
    merkle_tree,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import to_multiset, make_df


def paragraphs(text):
    return [
        re.findall(r"(?s).*?[.!?] |.+", para)
        for para in re.findall(r"[^\n]*\n+|[^\n]+", text or "")
    ]


def root(text):
    def digest(parts):
        return sha256(b"".join(parts)).digest()

    section_hashes = []
    para_hashes = []
    paras = paragraphs(text)
    for sentences, next_para in zip(paras, [*paras[1:], ["#"]]):
        para_hashes.append(
            digest(digest([sentence.encode()]) for sentence in sentences)
        )
        if (
            sentences[-1].endswith("\n\n")
            or next_para[0].startswith("#")
            or para_hashes[-1][0] % 8 == 0
        ):
            section_hashes.append(digest(para_hashes))
            para_hashes = []
    return digest(section_hashes).hex()


def generate_random_texts(count):
    rng = random.Random(1)
    return [
        "".join(
            rng.choices(["a", "é", ". ", ".", " ", "\n", "#"], k=rng.randint(0, 30))
        )
        for _ in range(count)
    ]


def compared(spark, pairs):
    pairs_df = make_df(spark, "old string, new string", pairs)
    old, new = col("old"), col("new")
    tree_diff = compare_trees(merkle_tree(old), merkle_tree(new))
    rows = pairs_df.select(old, new, tree_diff, compare_texts(old, new)).collect()
    assert all(
        text_diff == (root(old_text), root(new_text), *diff)
        for old_text, new_text, diff, text_diff in rows
    )
    return [row[:3] for row in rows]


def test_merkle_roots_match_reference_implementation(spark):
    rows = [*enumerate(generate_random_texts(300)), *make_edge_case_rows()]
    expected = [(doc_id, root(text), "theirs") for doc_id, text in rows]
    assert to_multiset(
        fingerprint(documents(spark, rows)), "doc_id", "fingerprint", "key"
    ) == to_multiset(expected)
    assert len({digest for _, digest, _ in expected}) == len(
        {text or "" for _, text in rows}
    )
    assert fingerprint(documents(spark, [])).collect() == []


def test_similarity_is_length_weighted_sentence_overlap(spark):
    texts = generate_random_texts(300)
    for old, new, diff in compared(
        spark, [*zip(texts, texts[1:]), *((text, text[:-4] + "\nb") for text in texts)]
    ):
        old_counts, new_counts = (
            Counter(sentence for para in paragraphs(text) for sentence in para)
            for text in (old, new)
        )
        shared_chars = sum(map(len, (old_counts & new_counts).elements()))
        assert diff.likeness == pytest.approx(
            2 * shared_chars / len(old + new) if old + new else 1
        )
        assert sum(end - start for start, end in diff.added) == len(new) - shared_chars


def test_tree_diff_locates_added_and_removed_spans(spark):
    old = "# Été 😀\n\nFirst. Second. Third.\nMoved away.\n\n# End\nSame. Gone. Too. "
    new = "Moved away.\n\n# Été 😀\n\nFirst. Changed! Third.\n# End\nSame. "
    (_, _, diff), (_, _, empty_diff) = compared(spark, [(old, new), (None, "")])
    assert [old[start:end] for start, end in diff.removed] == [
        "Second. ",
        "Gone. Too. ",
    ]
    assert [new[start:end] for start, end in diff.added] == ["Changed! "]
    assert tuple(empty_diff) == (1, [], [])
