"""Tests for reading JSON array files and publishing to an embedded database."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length
from curricle.plans.units import UNIT_FILE_SCHEMA, compute_unit_sizes
from curricle.sources import json_arrays
from curricle.sources.json_files import (
    MalformedFilesError,
    find_malformed_files,
    read_json_arrays,
)
from curricle.warehouse import Table
from tests.support import to_multiset
from tests.test_json import MALFORMED_JSON

MART = Table("cdm.sample", "id bigint, title string, flag smallint")


def test_array_files_yield_one_row_per_element(spark, tmp_path):
    title = ' "Кафедра"\n😀 '
    disciplines = [
        {"id": "5", "editors": [{"id": 1}, {"id": 1}]},
        {"editors": "none"},
        {"editors": [7]},
    ]
    files = {
        "a б.json": [
            {"id": 1, "title": title, "work_programs": disciplines},
            {"id": 2},
        ],
        "none.json": [],
    }
    for name, units in files.items():
        (tmp_path / name).write_text(
            json.dumps(units, indent=2, ensure_ascii=False), encoding="utf-8"
        )
    units = read_json_arrays(spark, str(tmp_path), UNIT_FILE_SCHEMA)
    assert to_multiset(compute_unit_sizes(units)) == to_multiset(
        [(1, title, 3, 3), (2, None, None, 0)]
    )


def test_malformed_files_are_reported_with_path_and_reason(spark, tmp_path):
    # The malformed files are synthetic test data.
    files = {
        "good": "[]",
        "empty": "",
        "cut": '[{"id": 1',
        "trailing": '[{"id": 1}] [{"id": 2}]',
        "object": "{}",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    reason_by_file = {
        path.rpartition("/")[2]: reason
        for path, reason in find_malformed_files(spark, str(tmp_path)).collect()
    }
    assert reason_by_file == {
        "empty": "not_json",
        "cut": "not_json",
        "trailing": "not_json",
        "object": "wrong_shape",
    }
    with pytest.raises(MalformedFilesError, match="/trailing: not_json"):
        read_json_arrays(spark, str(tmp_path), UNIT_FILE_SCHEMA)


def test_reads_200_mb_single_line_array_without_truncation(spark, tmp_path):
    (tmp_path / "units.json").write_text(
        json.dumps([{"id": n, "title": "x}" + "x" * 9_998} for n in range(20_000)])
    )
    units_df = read_json_arrays(spark, str(tmp_path), UNIT_FILE_SCHEMA)
    assert tuple(
        units_df.agg(count_distinct("id"), F.sum(length("title"))).first()
    ) == (20_000, 200_000_000)


def test_array_elements_are_validated_across_batch_boundaries(monkeypatch):
    monkeypatch.setattr(json_arrays, "_CHARACTERS_PER_BATCH", 1)
    elements = [
        '{"a": [1.5e3, true, null, "]},\\"\\ud83d\\ude00 and so on and on"]}',
        "{ }",
    ]
    assert (
        list(json_arrays.iter_array_elements(f" [{elements[0]} ,\n{elements[1]}] "))
        == elements
    )
    wrong_shape_json = [
        "null",
        "{}",
        '"[]"',
        "[{}, 1]",
        "[null]",
        "[[]]",
        "[1234567890123456789.5e10]",
    ]
    for text, reason in (
        dict.fromkeys(MALFORMED_JSON, "not_json")
        | dict.fromkeys(wrong_shape_json, "wrong_shape")
    ).items():
        with pytest.raises(json_arrays.MalformedArrayError, match=reason):
            list(json_arrays.iter_array_elements(text))
