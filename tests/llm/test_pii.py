"""All names, addresses and numbers in this module are synthetic test data."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from curricle.llm.pii import (
    SPANS_TYPE,
    estimate_labeler_accuracies,
    detect_pii,
    label_candidates,
    redact_spans,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import to_multiset, get_executed_plan, make_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_spans_marked_certain_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+1",
        "(20) ",
        "1.2.3",
        "255",
        "256",
        "007",
        "😀",
        "\n",
        "x",
    ]
    fragments += ["4111 1111 1111 1111"]
    rows = [
        *enumerate(
            "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
        ),
        *make_edge_case_rows(),
    ]
    rows += [(None, "a@b.c_d@e.f"), (-1, "a@b.c"), (-1, "a@b.c"), (-1, "to a@b.c")]
    detections = (
        detect_pii(documents(spark, rows)).select("doc_id", "spans", "kind").collect()
    )
    actual = [
        (row.doc_id, tuple(span[:3] for span in row.spans if span.certain), row.kind)
        for row in detections
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, reference_pii_spans(text), "theirs") for doc_id, text in rows
    )
    assert {span[0] for _, spans, _ in actual for span in spans} == PII_RULES.keys()


def test_detects_spans_from_labeler_votes_and_handles_long_runs(spark):
    long_runs = (
        "a" * 300_000 + " @ " + "1 " * 100_000 + "1." * 7 + "9" * 300_000 + " z@y.x"
    )
    expected = {
        "😀 call (212) 555-0142 today": [("local_phone", "(212) 555-0142")],
        "call +1 (212) 555-0142": [("phone", "+1 (212) 555-0142")],
        "order 120 555 0142": [],
        "SSN: 123-45-6780, not 000-45-6780": [("social_security", "123-45-6780")],
        "born on 1984-03-12; released 2001-05-06": [("birth_date", "1984-03-12")],
        "lives at 12 Quince Lane.": [("address", "12 Quince Lane")],
        "Dear Maria Garcia, ask Dr. Orrin Vexley or Quiet Bay.": [
            ("name", "Maria Garcia"),
            ("name", "Orrin Vexley"),
        ],
        "under the Apache License, from Smith College": [],
        long_runs: [("email", "z@y.x"), ("ip", "1.1.1.1")],
    }
    detections = detect_pii(documents(spark, enumerate(expected))).collect()
    assert {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in detections
    } == expected


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.8, 0.6, 0.9])
    true_labels = np.where(rng.random(50_000) < 0.25, 1, -1)[:, None]
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < accuracies, 1, -1)
        * (rng.random((50_000, 4)) < 0.7)
    )
    class_prior, estimated_accuracies, _ = estimate_labeler_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert [class_prior, *estimated_accuracies] == pytest.approx(
        [0.25, *accuracies], abs=0.02
    )


def test_plan_has_no_python_udfs(spark):
    plan = get_executed_plan(label_candidates(documents(spark, [(1, "a@b.c")])))
    assert not [keyword for keyword in ("Python", "Pandas", "Arrow") if keyword in plan]


def test_handles_empty_input(spark):
    assert detect_pii(documents(spark, [])).collect() == []


def test_redaction_covers_every_span_once(spark):
    cases = [
        ("😀 ab cd é", [("phone", 5, 7), ("email", 2, 4)], "😀 <email> <phone> é"),
        (
            "0123456789",
            [("ip", 1, 3), ("phone", 1, 6), ("card", 2, 4), ("name", 5, 8)],
            "0<phone>89",
        ),
        (
            "abcd",
            [("ip", 0, 2), ("ip", 0, 2), ("name", 2, 4), ("card", 2, 4)],
            "<ip><card>",
        ),
        (
            "é 12 " * 100_000,
            [("ip", offset + 2, offset + 4) for offset in range(0, 500_000, 5)],
            "é <ip> " * 100_000,
        ),
        ("clean", [], "clean"),
        ("unknown", None, "unknown"),
        ("", [], ""),
        (None, [], None),
    ]
    fields = ("kind", "start", "end")
    rows = [
        (text, spans and [dict(zip(fields, span)) for span in spans])
        for text, spans, _ in cases
    ]
    annotated_df = make_df(spark, f"text string, spans {SPANS_TYPE}", rows)
    assert to_multiset(
        annotated_df.select("text", redact_spans(col("text"), col("spans")))
    ) == to_multiset(case[::2] for case in cases)
