"""End-to-end query tests on a small university dataset with hand-computed results. All names are fictional.

Mondays in January 2023 include the 2nd, 9th and 16th. Discipline 5 is in every plan. Plans 1 and 2 are in the registry,
plan 3 has no direction, and plan 4 never appears in the plan listing.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from curricle.queries import discover_queries
from curricle.sources import feeds
from tests.support import to_multiset, day, write_feed_file, make_poll

WEEK_1, WEEK_2, WEEK_3 = (day(day_number).date() for day_number in (2, 9, 16))
APPROVED = "одобрено"
IN_REVIEW = "на экспертизе"
IN_PROGRESS = "в работе"
BACHELOR = "бакалавриат"
MASTER = "магистратура"


def row(fetch_id, day_number, *values):
    return fetch_id, *make_poll(day(day_number + 0.5), *values)[1:]


def make_discipline(wp_id, status, description=None, code=None):
    base_fields = {
        "id": wp_id,
        "discipline_code": code or f"{wp_id}0",
        "title": f"Course {wp_id}",
    }
    return base_fields | {"status": status, "description": description}


def record(registry_id, *field_values):
    field_names = (
        "direction_code",
        "edu_program_id",
        "edu_program_name",
        "faculty_name",
        "training_period",
    )
    return {
        "result": [
            {
                "id": registry_id,
                **dict(zip((*field_names, "selection_year"), field_values)),
            }
        ]
    }


OPTICS = {"id": 11, "ap_isu_id": 71, "year": 2022, "title": "Optics"}
LASERS = {"id": 12, "ap_isu_id": 72, "year": "2023", "title": "Lasers"}
ANN = {"id": 1, "username": "ann", "first_name": "Ann"}
BOB = {"id": 2, "username": "bob", "isu_number": "1234567"}
FIELDS_OF_STUDY = [{"number": "12.03", "id": 31}, {"number": "12.03", "id": 30}]
DIRECTIONS_2022 = [
    {"year": 2022, "qualification": "bachelor", "field_of_study": FIELDS_OF_STUDY}
]
DIRECTIONS_2023 = [{"year": 2023, "qualification": "master"}]
TOOLS = [{"id": 90, "wp_id": 5}, {"id": 91, "wp_id": 99}]

LANDING_ROWS = {
    feeds.PLAN_LIST: [
        row(
            1, 2, 1, [OPTICS], [make_discipline(5, "WK"), make_discipline(6, "AC", "")]
        ),
        row(
            2,
            3,
            2,
            [LASERS],
            [
                make_discipline(5, "WK"),
                make_discipline(7, "AC"),
                make_discipline(7, "EX", "old"),
            ],
        ),
        row(
            3,
            4,
            3,
            [],
            [make_discipline(5, "WK"), make_discipline(8, None, code="n/a")],
        ),
        row(
            4,
            16,
            1,
            [OPTICS | {"title": "Photonics"}],
            [make_discipline(5, "AC", "new")],
        ),
    ],
    feeds.PLAN_DETAIL: [
        row(1, 2, 1, 71, "in_work", 240, DIRECTIONS_2022),
        row(2, 2, 2, 72, "in_work", 121, DIRECTIONS_2023),
        row(3, 3, 2, 72, "in_work", 121, DIRECTIONS_2023),
        row(4, 4, 2, 72, "verified", 120, DIRECTIONS_2023),
        row(5, 3, 1, 71, "in_work", None, DIRECTIONS_2022),
        row(6, 3, 4, 74, "verified", 120, DIRECTIONS_2023),
    ],
    feeds.UNIT: [
        row(1, 2, 21, "Physic", [{"id": 5, "editors": [ANN]}]),
        row(
            2,
            3,
            21,
            "Physics",
            [{"id": 5, "editors": [ANN, BOB]}, {"id": 6, "editors": [BOB]}],
        ),
        row(
            3,
            3,
            22,
            "Maths",
            '[{"id": 7, "editors": [{"id": 3.0}, {"id": 1e2}]}, {"id": 8.0}]',
        ),
    ],
    feeds.MARKUP: [
        row(1, 2, 5, "", "50", [], [{"id": 1}, {"id": 2}]),
        row(2, 2, 7, "", "70", None, [{"id": 1}]),
    ],
    feeds.PLAN_YEAR: [
        row(1, 2, 1, "2022/2023", 71, "", [{"id": 6}]),
        row(2, 2, 2, "2022/2023", 72, "", []),
    ],
    feeds.REGISTRY: [
        row(
            1, 8, 71, 200, record(71, "12.03", " 41", "Optics", "Physics", "4", "2022")
        ),
        row(2, 8, 72, 200, record(72, "12.04", "4x", "Lasers", "physics", "2", "2023")),
    ],
    feeds.TOOL_PAGE: [
        row(1, 2, 1, WEEK_1, 1, 200, {"count": 2, "results": TOOLS}),
        row(2, 9, 1, WEEK_2, 1, 200, {"count": 21, "results": TOOLS}),
        row(3, 16, 1, WEEK_3, 1, 500, ""),
    ],
    feeds.DISCIPLINE: [],
}

DISCIPLINE_KPI_COLUMNS = "disciplines long, approved long, annotated long, approved_ratio double, annotated_ratio double"
PLAN_KPI_COLUMNS = "plans long, approved long, incorrect long, approved_ratio double, incorrect_ratio double"


def with_ratios(*group_and_counts):
    *_, total, first_count, second_count = group_and_counts
    return *group_and_counts, first_count / total, second_count / total


def make_weekly_rows(*groups):
    """Build expected rows for two identical weeks, then the week discipline 5 is approved and gains a description."""
    weeks = ((WEEK_1, 1), (WEEK_2, 1), (WEEK_3, 2))
    return [
        with_ratios(week, *group[0], *group[counts_index])
        for week, counts_index in weeks
        for group in groups
    ]


COUNTS_BY_SLICE = [
    (("total", None, None), (4, 1, 2), (4, 2, 3)),
    (("discipline_unit", "21", None), (2, 1, 1), (2, 2, 2)),
    (("discipline_unit", "22", None), (1, 0, 1), (1, 0, 1)),
    (("discipline_unit", None, None), (1, 0, 0), (1, 0, 0)),
    (("programme", "41", 2022), (1, 0, 0), (1, 1, 1)),
    (("programme", None, 2023), (2, 0, 1), (2, 1, 2)),
    (("level", BACHELOR, None), (1, 0, 0), (1, 1, 1)),
    (("level", MASTER, None), (2, 0, 1), (2, 1, 2)),
    (("programme_unit", "21", None), (1, 0, 0), (1, 1, 1)),
    (("programme_unit", None, None), (2, 0, 1), (2, 1, 2)),
    (("academic_year", "2022/2023", None), (1, 1, 1), (1, 1, 1)),
]

EXPECTED = {
    "discipline_history": (
        "fetch_id long, constr_id long, dir_constr_id long, dir_isu_id long, discipline_code long, status string, "
        "title string, description string, update_ts timestamp_ntz",
        [
            (1, 5, 11, 71, 50, "WK", "Course 5", None, day(2.5)),
            (1, 6, 11, 71, 60, "AC", "Course 6", "", day(2.5)),
            (2, 5, 12, 72, 50, "WK", "Course 5", None, day(3.5)),
            (2, 7, 12, 72, 70, "EX", "Course 7", "old", day(3.5)),
            (3, 5, None, None, 50, "WK", "Course 5", None, day(4.5)),
            (3, 8, None, None, None, None, "Course 8", None, day(4.5)),
            (4, 5, 11, 71, 50, "AC", "Course 5", "new", day(16.5)),
        ],
    ),
    "dim_directions": (
        "constr_id long, selection_year int, isu_id long, title string",
        [(11, 2022, 71, "Photonics"), (12, 2023, 72, "Lasers")],
    ),
    "dim_plans": (
        "id long, direction_id long, edu_program_id long, edu_program_name string, unit_id long, level_id long, "
        "level_name string, selection_year int",
        [
            (71, 30, 41, "Optics", 21, 2, BACHELOR, 2022),
            (72, None, None, "Lasers", None, 1, MASTER, 2023),
        ],
    ),
    "dim_editors": (
        "id long, username string, first_name string, last_name string, email string, isu_number string",
        [(1, "ann", "Ann", None, None, None), (2, "bob", None, None, None, "1234567")],
    ),
    "bridge_discipline_editors": (
        "wp_id long, editor_id long",
        [(5, 1), (5, 2), (6, 2)],
    ),
    "stream_unit_disciplines": (
        "unit_id long, wp_id long, documents long",
        [(21, 5, 2), (21, 6, 1), (22, 7, 1), (22, None, 1)],
    ),
    "mart_unit_statuses": (
        "wp_id long, discipline_code long, wp_title string, state_name string, unit_title string, "
        "description_flag smallint, number_of_editors long",
        [
            (5, 50, "Course 5", APPROVED, "Physics", 1, 2),
            (6, 60, "Course 6", APPROVED, "Physics", 1, 1),
            (7, 70, "Course 7", IN_REVIEW, "Maths", 1, 0),
            (8, None, "Course 8", IN_PROGRESS, None, 0, 0),
        ],
    ),
    "mart_plan_statuses": (
        "edu_program_name string, selection_year int, unit_title string, level_name string, up_id long, "
        "state_name string, state_count long, annotated long",
        [
            ("Optics", 2022, "Physics", BACHELOR, 71, APPROVED, 1, 1),
            ("Lasers", 2023, None, MASTER, 72, APPROVED, 1, 1),
            ("Lasers", 2023, None, MASTER, 72, IN_REVIEW, 1, 1),
        ],
    ),
    "mart_office_report": (
        "up_id long, edu_program_name string, discipline_code long, wp_title string, unit_title string, "
        "state_name string, description_flag int, prerequisites_cnt int, outcomes_cnt int, number_of_editors long, "
        "link string",
        [
            (
                71,
                "Optics",
                50,
                "Course 5",
                "Physics",
                APPROVED,
                1,
                0,
                2,
                2,
                "curriculum.example/work-program/5",
            )
        ],
    ),
    "count_missing_markup": ("selection_year int, missing long", [(2023, 1)]),
    "kpi_plan_changes": (
        "fetch_id long, constr_id long, update_ts timestamp_ntz, previous_ts timestamp_ntz, old_status string, "
        "new_status string, old_labor int, new_labor int, labor_delta long, changed string",
        [
            (4, 2, day(4.5), day(2.5), "in_work", "verified", 121, 120, -1, "both"),
            (5, 1, day(3.5), day(2.5), "in_work", "in_work", 240, None, None, "labor"),
        ],
    ),
    "kpi_discipline_changes": (
        "constr_id long, fetch_id long, update_ts timestamp_ntz, old_status string, new_status string, "
        "description_change string",
        [(5, 4, day(16.5), "WK", "AC", "added")],
    ),
    "kpi_plan_trend": (
        f"day date, {PLAN_KPI_COLUMNS}",
        [
            with_ratios(day(2).date(), 1, 0, 1),
            with_ratios(day(3).date(), 1, 0, 1),
            with_ratios(day(4).date(), 1, 1, 0),
        ],
    ),
    "kpi_plans_by_slice": (
        f"year int, slice string, member string, {PLAN_KPI_COLUMNS}",
        [
            *(
                with_ratios(2022, *group, 1, 0, 0)
                for group in [
                    ("total", None),
                    ("level", "bachelor"),
                    ("programme", "41"),
                ]
            ),
            *(
                with_ratios(2022, *group, 1, 0, 0)
                for group in [("programme_unit", "21"), ("academic_year", "2022/2023")]
            ),
            *(
                with_ratios(2023, slice_name, None, 1, 1, 0)
                for slice_name in ("total", "programme", "programme_unit")
            ),
            with_ratios(2023, "level", "master", 1, 1, 0),
        ],
    ),
    "kpi_disciplines_by_slice": (
        f"slice string, member string, year int, {DISCIPLINE_KPI_COLUMNS}",
        [
            with_ratios(*group, *current_counts)
            for group, _, current_counts in COUNTS_BY_SLICE
        ],
    ),
    "kpi_trend_by_slice": (
        f"week_start date, slice string, member string, year int, {DISCIPLINE_KPI_COLUMNS}",
        make_weekly_rows(*COUNTS_BY_SLICE),
    ),
    "kpi_trend_by_direction": (
        f"week_start date, dir_constr_id long, selection_year int, isu_id long, title string, {DISCIPLINE_KPI_COLUMNS}",
        make_weekly_rows(
            ((11, 2022, 71, "Photonics"), (2, 1, 1), (2, 2, 2)),
            ((12, 2023, 72, "Lasers"), (2, 0, 1), (2, 0, 1)),
            ((None, None, None, None), (2, 0, 0), (2, 0, 0)),
        ),
    ),
    "kpi_trend_by_editor": (
        f"week_start date, editor_id long, username string, first_name string, last_name string, {DISCIPLINE_KPI_COLUMNS}",
        make_weekly_rows(
            ((1, "ann", "Ann", None), (1, 0, 0), (1, 1, 1)),
            ((2, "bob", None, None), (2, 1, 1), (2, 2, 2)),
            ((None, None, None, None), (2, 0, 1), (2, 0, 1)),
        ),
    ),
    "kpi_discipline_trend_by_plan": (
        f"week_start date, plan_id long, {DISCIPLINE_KPI_COLUMNS}",
        make_weekly_rows(
            ((1,), (2, 1, 1), (1, 1, 1)),
            ((2,), (2, 0, 1), (2, 0, 1)),
            ((3,), (2, 0, 0), (2, 0, 0)),
        ),
    ),
    "paged_source_read": (
        "feed_id long, run_date date, page int, position int, id long, type string, wp_id long",
        [
            (1, week, 1, *tool)
            for week in (WEEK_1, WEEK_2)
            for tool in [(1, 90, None, 5), (2, 91, None, 99)]
        ],
    ),
    "check_unique_keys": (
        "dimension string, id long, year int, variants long",
        [("dirs", 11, 2022, 2), ("units", 21, None, 2)],
    ),
    "check_text_lengths": (
        "field string, id long, value string, length int, max_length int",
        [("isu_number", 2, "1234567", 7, 6)],
    ),
    "check_integer_fields": (
        "field string, value string, occurrences long, first_seen timestamp_ntz, last_seen timestamp_ntz",
        [
            ("discipline_code", "n/a", 1, day(4.5), day(4.5)),
            ("edu_program_id", "4x", 1, day(8.5), day(8.5)),
        ],
    ),
    "check_orphan_references": (
        "kind string, id long",
        [
            ("plan_without_detail", 3),
            ("detail_without_plan", 4),
            ("discipline_without_unit", 8),
            ("code_without_markup", 60),
            ("tool_without_discipline", 91),
        ],
    ),
    "check_crawl_completeness": (
        "feed_id long, run_date date, declared long, expected_pages long, missing_pages long, tools long, "
        "complete boolean",
        [
            (1, WEEK_1, 2, 1, 0, 2, True),
            (1, WEEK_2, 21, 3, 2, 2, False),
            (1, WEEK_3, None, None, None, 0, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for feed, rows in LANDING_ROWS.items():
        write_feed_file(folder, feed, rows)

    def run_query(name):
        result_df = discover_queries()[name](spark, str(folder))
        return result_df.schema.simpleString(), to_multiset(result_df)

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_schema_and_rows(results, name):
    schema, rows = results[name].result()
    assert schema == StructType.fromDDL(EXPECTED[name][0]).simpleString()
    assert rows == to_multiset(EXPECTED[name][1])
