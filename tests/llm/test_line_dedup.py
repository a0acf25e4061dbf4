from collections import defaultdict

import pytest

from curricle.llm.line_dedup import drop_common_lines
from tests.llm.corpus import documents, ascii_lower, make_edge_case_rows
from tests.support import to_multiset

FOOTER = "Twenty code points 😀"
SHORT = "Nineteen code point"
ROWS = [
    (1, f"own\n{FOOTER}\n{SHORT}\n\t{FOOTER.upper()} \r\n"),
    (2, f"{SHORT}\n{FOOTER}"),
    (3, f"{FOOTER}\n{SHORT}\n{FOOTER}"),
    (None, FOOTER),
    *[(4, "a line of two ids only, however often")] * 3,
    (5, "a line of two ids only, however often"),
    *(
        (doc_id, f"{letter}cole, where case counts beyond A-Z")
        for doc_id, letter in enumerate("Ééé", start=6)
    ),
    *make_edge_case_rows(),
]


def reference_line_dedup(rows, keep_last):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        common_lines = {
            line
            for line in lines
            if len(normalize(line)) >= 20 and len(doc_ids_by_line[normalize(line)]) >= 3
        }
        retained_lines = [
            x
            for x in lines
            if x not in common_lines
            or (keep_last and doc_id == max(doc_ids_by_line[normalize(x)] - {None}))
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "theirs"


@pytest.mark.parametrize("keep_last", [True, False])
def test_matches_reference_implementation(spark, keep_last):
    result_df = drop_common_lines(documents(spark, ROWS), keep_last=keep_last)
    actual = to_multiset(result_df, "doc_id", "text", "n_lines", "n_dropped", "line")
    assert actual == to_multiset(reference_line_dedup(ROWS, keep_last))
    assert (1, f"own\n{SHORT}\n", 5, 2, "theirs") in actual


def test_handles_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
