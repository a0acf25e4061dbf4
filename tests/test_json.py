"""Tests for JSON validation, comparison and flattening. The malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, format_string, isnotnull, when

from curricle.functions.json_fields import (
    document,
    array_element_field,
    nested_field,
    integer_field,
    text,
)
from curricle.functions.json_text import (
    JSON_OBJECT,
    ARRAY_OF_OBJECTS,
    NOT_JSON,
    WRONG_SHAPE,
    object_with_array,
)
from curricle.functions.scalars import as_integer, digest
from curricle.operators.nested import (
    explode_json_array,
    explode_nested_json,
    validate_json,
    with_fields,
)
from tests.support import to_multiset, make_df

MALFORMED_JSON = [
    *(
        "",
        " ",
        "<html>",
        '[{"a": 1',
        "\ufeff[]",
        '[{"a": "tab\there"}]',
        r'[{"a": "\x"}]',
    ),
    *("[] x", "[][]", "[]]", "[],", "[],[]", '{"a": 1}}', '[]],[[{"a": 1}]'),
    *("[{'a': 1}]", '[{"a": NaN}]', '[{"a": 01}]', '[{"a": 1,}]', "[/* c */]"),
    *('[{"a": 1, "a": 1}]', r'{"x": {"a": 1, "\u0061": 2}}'),
]


def texts(spark, *rows):
    return make_df(spark, "json string", [(row,) for row in rows])


@pytest.mark.parametrize(
    ("shape", "fitting", "misshapen"),
    [
        (
            ARRAY_OF_OBJECTS,
            ["[]", " [ ]\n", '[{}, {"a": [1]}]'],
            ["null", "{}", '"[]"', "[{}, 1]", "[null]", "[[]]"],
        ),
        (JSON_OBJECT, ["{}", '{"a": null}'], ["null", "[]", "[{}]", "7"]),
        (
            object_with_array("r"),
            ['{"r": []}', '{"r": [{}]}'],
            ["{}", '{"r": null}', '{"r": {}}', '{"R": []}', "[]"],
        ),
    ],
)
def test_validation_flags_malformed_json_and_wrong_shapes(
    spark, shape, fitting, misshapen
):
    expected = (
        dict.fromkeys([None, *fitting])
        | dict.fromkeys(misshapen, WRONG_SHAPE)
        | dict.fromkeys(MALFORMED_JSON, NOT_JSON)
    )
    assert (
        dict(validate_json(texts(spark, *expected), ["json"], shape).collect())
        == expected
    )


def test_malformed_json_takes_precedence_over_wrong_shape_in_another_column(spark):
    df = make_df(spark, "a string, b string", [("{}", "["), ("[", "{}")])
    assert to_multiset(validate_json(df, ["a", "b"], ARRAY_OF_OBJECTS), "fault") == {
        (NOT_JSON,): 2
    }


@pytest.mark.parametrize(
    ("shape", "wrapping"),
    [(JSON_OBJECT, "%s"), (ARRAY_OF_OBJECTS, '[%1$s, {"inner": %1$s}]')],
)
def test_content_hashes_match_iff_json_values_are_equal(spark, shape, wrapping):
    equivalent_groups = [
        {
            '{"a":1,"b":[2]}',
            ' { "b" : [ 2 ],\n"a" : 1 } ',
            '{"a":1.0,"b":[2e0]}',
            '{"a":10E-1,"b":[2.00]}',
        },
        {'{"a":"я/😀"}', r'{"a":"\u044F\/\ud83d\ude00"}'},
        {'{"a":5100000000}', '{"a":5.1e9}'},
        {'{"a":-0.00025}', '{"a":-2.5E-4}'},
        {'{"a":0}', '{"a":-0.0}', '{"a":-0e1}'},
        {r'{"a":"\" 1.0","b":1}', r'{"a":"\" 1.0","b":1e0}'},
        {r'{"a":"\" 1","b":1e0}'},
        {'{"a":1e20}', '{"a":100000000000000000000}', '{"a":0.01E+22}'},
        {'{"a":1e18}', '{"a":1000000000000000000}'},
        {'{"a":1e-19}', '{"a":0.0000000000000000001}'},
        {'{"a":12345678901234567890e0}', '{"a":12345678901234567890}'},
        {'{"a":12345678901234567891e0}'},
        {'{"a":-1e400}', '{"a":-10e399}'},
        {'{"a":9007199254740993}'},
        {'{"a":9007199254740992}'},
        *(
            {json_text}
            for json_text in (
                '{"a":1}',
                '{"a":"1"}',
                '{"a":[1,2]}',
                '{"a":[2,1]}',
                '{"a":null}',
                "{}",
                None,
            )
        ),
    ]
    df = texts(spark, *set().union(*equivalent_groups))
    wrapped_df = df.withColumn(
        "wrapped", when(isnotnull("json"), format_string(wrapping, "json"))
    )
    hashed_df = validate_json(wrapped_df, ["wrapped"], shape, hash_values=True)
    json_by_hash = {}
    for row in hashed_df.collect():
        json_by_hash.setdefault(bytes(row.content_hash), set()).add(row.json)
    assert set(map(frozenset, json_by_hash.values())) == set(
        map(frozenset, equivalent_groups)
    )


def test_numbers_are_normalized_in_json_with_a_very_long_string(spark):
    long_text = r"word \" " * 100_000
    df = texts(
        spark, *(f'{{"a": "{long_text}", "b": {number}}}' for number in ("100", "1e2"))
    )
    assert (
        validate_json(df, ["json"], JSON_OBJECT, hash_values=True)
        .select("content_hash")
        .distinct()
        .count()
        == 1
    )


def test_digest_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("-", None),
    ]
    assert make_df(spark, "x string, y string", pairs).select(
        digest("x", "y")
    ).distinct().count() == len(pairs)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_as_integer_parses_integers_and_returns_null_for_invalid_input(
    spark, with_settings, ansi
):
    expected = {
        "77": 77,
        " +077 ": 77,
        "-5": -5,
        "2147483647": 2**31 - 1,
        "0" * 30 + "1": 1,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            " ",
            "x",
            "7.0",
            "1e2",
            "7 7",
            "- 7",
            "7\n",
            "\t7",
            "٧",
            "2147483648",
        ]
    )
    with with_settings({"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(
                texts(spark, *expected)
                .select("json", as_integer("json", "int"))
                .collect()
            )
            == expected
        )


def test_with_fields_extracts_all_field_types(spark):
    items = [{"id": 1.0}, 2, {"id": 3}]
    body = json.dumps(
        {
            "n": "12",
            "flag": True,
            "s": "text",
            "none": None,
            "unit": {"id": 4},
            "items": items,
        }
    )
    fields = {
        "quoted": integer_field("n"),
        "flag": text("flag"),
        "missing": text("other"),
        "string_as_json": document("s"),
        "null_as_json": document("none"),
        "unit": nested_field("unit", integer_field("id")),
        "ids": array_element_field("items", integer_field("id")),
    }
    row = with_fields(texts(spark, body), "json", **fields).select(*fields).first()
    assert tuple(row) == (12, "true", None, '"text"', None, 4, [None, None, 3])


def test_extracted_fields_preserve_number_formatting(spark):
    df = texts(
        spark,
        '{"t": 1.50, "d": [{"id": 5.0}, 1e2, 0.12345678901234567890123456789012345678901, ": 1.0"]}',
    )
    row = with_fields(df, "json", t=text("t"), d=document("d")).first()
    assert (row.t, row.d) == (
        "1.50",
        '[{"id":5.0},1e2,0.12345678901234567890123456789012345678901,": 1.0"]',
    )


def test_hashing_rejects_malformed_numbers(spark):
    df = texts(
        spark,
        '[{"a": 01.5}]',
        '[{"a": 1.5.5}]',
        '[{"a": 1, 1.5: 2}]',
        '[{"a": 1.}]',
        '[{"a": 1e}]',
    )
    assert to_multiset(
        validate_json(df, ["json"], ARRAY_OF_OBJECTS, hash_values=True), "fault"
    ) == {(NOT_JSON,): 5}


def test_explode_json_array_adds_positions_and_skips_empty_arrays(spark):
    exploded_df = explode_json_array(
        texts(spark, '[{"id": 5}, {}, {"id": 5}]', "[]", None),
        "json",
        id=integer_field("id"),
    )
    assert to_multiset(exploded_df, "position", "id") == to_multiset(
        [(1, 5), (2, None), (3, 5)]
    )


def test_explode_nested_json_skips_non_array_values(spark):
    df = texts(
        spark,
        '{"e": {"id": 1}}',
        r'{"e": "[{\"id\": 2}]"}',
        '{"e": null}',
        "{}",
        '{"e": [{"id": 3}]}',
    )
    assert to_multiset(
        explode_nested_json(df, "json", "e", id=integer_field("id")), "id"
    ) == to_multiset([(3,)])


def test_filter_does_not_reparse_json(spark):
    parsed_df = with_fields(
        spark.range(1).selectExpr("string(id) AS json"),
        "json",
        a=integer_field("a"),
        b=text("b"),
    )
    plan = (
        parsed_df.where(isnotnull("a") & (col("b") != "x"))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("from_json") == 1
