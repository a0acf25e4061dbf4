import math
from collections import Counter

import pytest

from curricle.llm.language_id import (
    CharacterNgrams,
    identify_language,
    train_language_model,
)
from curricle.llm.queries import predicted_languages, read_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, make_df


def make_labelled_df(spark, rows):
    return make_df(spark, "lang string, text string", rows)


def test_posterior_matches_naive_bayes(spark):
    def count_ngrams(text):
        padded = text.lower() + " "
        return Counter(
            padded[start : start + size]
            for size in (1, 2)
            for start in range(len(text))
        )

    examples = [("aa", "abab"), ("aa", "Ba"), ("bb", "bbé")]
    query_text = "abÉ"
    ngrams = CharacterNgrams(longest=2)
    joint_probs = {}
    for language, prior in (("aa", 2 / 3), ("bb", 1 / 3)):
        counts = sum(
            (count_ngrams(text) for lang, text in examples if lang == language),
            Counter(),
        )
        likelihoods = (
            (counts[ngram] + 0.1) / (counts.total() + 0.1 * ngrams.buckets)
            for ngram in count_ngrams(query_text).elements()
        )
        joint_probs[language] = prior * math.prod(likelihoods)
    model = train_language_model(
        make_labelled_df(spark, [*examples, (None, query_text)]), ngrams
    )
    result = identify_language(documents(spark, [(1, query_text)]), model).first()
    assert result.lang_pred == max(joint_probs, key=joint_probs.get)
    assert result.score == pytest.approx(
        max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-4
    )


def test_handles_edge_cases_and_prefix_in_another_language(spark):
    other_syllables = ("zh", "yq", "wx")
    model = train_language_model(
        make_labelled_df(
            spark,
            [
                ("ka", generate_text(1, 500)),
                ("zh", generate_text(2, 500, other_syllables)),
                ("zh", None),
            ],
        )
    )
    rows = [
        (1, generate_text(3, 3000, other_syllables) + " " + generate_text(4, 30_000)),
        (2, "12 + 34 😀"),
        (3, generate_text(5, 3, other_syllables)),
        *make_edge_case_rows(),
    ]
    predictions = (
        identify_language(documents(spark, rows), model)
        .select("doc_id", "lang_pred", "score", "key")
        .collect()
    )
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {2, 9000, 9001, 9002, None}
    assert {(1, "ka"), (3, "zh"), (9003, "ka"), (None, "ka")} <= {
        row[:2] for row in predictions
    }
    assert all(0 <= row.score <= 1 and row.key == "theirs" for row in predictions)


def test_breaks_ties_alphabetically(spark):
    model = train_language_model(
        make_labelled_df(spark, [("bb", "same"), ("aa", "same")])
    )
    assert to_multiset(
        identify_language(documents(spark, [(1, "same")]), model), "lang_pred", "score"
    ) == to_multiset([("aa", 0.5)])
    assert identify_language(documents(spark, []), model).collect() == []


def test_handles_empty_training_set_and_rejects_too_many_languages(spark):
    model = train_language_model(make_labelled_df(spark, []))
    assert to_multiset(
        identify_language(documents(spark, [(1, "word")]), model), "lang_pred", "score"
    ) == to_multiset([("und", 0.0)])
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            make_labelled_df(spark, [("aa", "a"), ("bb", "b")]), max_languages=1
        )


def test_held_out_accuracy(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    held_out_df = (
        predicted_languages(spark, folder)
        .where("held_out")
        .join(read_table(spark, folder, "documents"), "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
