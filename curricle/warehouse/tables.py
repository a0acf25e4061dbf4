"""Table definitions for the three layers: staging (stg), detail (dds) and marts (cdm).

Names follow the university's systems. `up` is a study plan and `op` its programme, `dir` a direction
(programme and intake year), `wp` or `disc` a discipline and `su` or `faculty` a teaching unit. `constr_id` is
an entity's id in the curriculum service and `isu_id` its id in the registry.
"""

from curricle.sources.feeds import Feed
from curricle.warehouse.store import Table

# Sort columns that order a key's versions in every history table.
VERSION_ORDER = ("update_ts", "fetch_id")


def quarantine_of(feed: Feed, layer: str = "quarantine") -> Table:
    """Return the quarantine table for a feed's raw rejected rows and their rejection reasons."""
    return Table(f"{layer}.{feed.name}", f"{feed.schema}, reason string")


def consumed_files_table(target: Table) -> Table:
    """Return the table of files ingested into `target` and their loaded arrival date ranges (null is unbounded)."""
    return _progress(
        target,
        "files",
        "path string, size bigint, modified bigint, loaded_from date, loaded_before date",
    )


def outcomes_table(target: Table) -> Table:
    """Return the table that records the outcome and run number of each poll processed for `target`."""
    return _progress(target, "outcomes", "fetch_id bigint, run int, outcome string")


def work_list_table(target: Table, scope: str = "") -> Table:
    """Return the table of keys covered by the last load of `target`, or of one `scope` of it."""
    return _progress(target, "keys" + scope.encode().hex(), "key bigint")


def pending_polls_table(feed: Feed) -> Table:
    """Return the table of raw polls that arrived before their key was listed. Those with no outcome are pending."""
    return Table(f"held.{feed.name}", feed.schema)


def late_rows_table(history: Table) -> Table:
    """Return the table of late-arriving polls, which reached `history` after a newer version was stored."""
    return Table(f"{history.name}_late", history.columns.removeprefix("id bigint, "))


def length_violations_table(dimension: Table) -> Table:
    """Return the table of values that exceed a dimension's `max_lengths`."""
    return Table(
        f"{dimension.name}_overlong",
        "field string, id bigint, value string, length int, max_length int",
    )


def _progress(target: Table, suffix: str, columns: str) -> Table:
    return Table(f"progress.{target.name.replace('.', '_')}_{suffix}", columns)


# Staging stores JSON as strings. `content_hash` hashes that JSON by value, so later loads can detect
# changes without reading or parsing the stored JSON.

DIR_DISC = Table(
    "stg.dir_disc",
    "id bigint, fetch_id bigint, constr_id bigint, dir_list string, disc_list string, "
    "update_ts timestamp_ntz, content_hash binary",
    key=("constr_id",),
    id_order=VERSION_ORDER,
)
OP_DIR = Table(
    "stg.op_dir",
    "id bigint, fetch_id bigint, constr_id bigint, isu_id bigint, status string, labor int, dir_list string, "
    "update_ts timestamp_ntz, content_hash binary",
    key=("constr_id",),
    id_order=VERSION_ORDER,
)
DISC_ANNOT = Table(
    "stg.disc_annot",
    "id bigint, fetch_id bigint, constr_id bigint, title string, discipline_code bigint, "
    "prerequisites string, outcomes string, update_ts timestamp_ntz, content_hash binary",
    key=("discipline_code",),
    id_order=VERSION_ORDER,
)
UNIT_DISC = Table(
    "stg.unit_disc",
    "fetch_id bigint, position int, faculty_id bigint, faculty_title string, wp_id bigint, disc_list string, "
    "update_ts timestamp_ntz, content_hash binary",
    key=("faculty_id",),
)
WP_BY_YEAR = Table(
    "stg.wp_by_year",
    "fetch_id bigint, position int, plan_id bigint, ap_isu_id bigint, title string, academic_year string, "
    "wp_id bigint, work_programs string, update_ts timestamp_ntz, content_hash binary",
)
DISC_BY_YEAR = Table(
    "stg.disc_by_year",
    "plan_id bigint, position int, ap_isu_id bigint, title string, academic_year string, wp_id bigint, "
    "work_programs string, snapshot int",
)
YEAR_SNAPSHOTS = Table(
    "stg.disc_by_year_snapshots", "academic_year string, snapshot int"
)
EVALUATION_TOOLS = Table(
    "stg.evaluation_tools", "id bigint, type string, name string, wp_id bigint"
)
UP_DESCRIPTION = Table(
    "stg.up_description",
    "id bigint, direction_code string, edu_program_id string, edu_program_name string, faculty_name string, "
    "training_period string, selection_year string, update_ts timestamp_ntz, fetch_id bigint",
    key=("id",),
)
UP_ISU = Table(
    "stg.up_isu",
    "fetch_id bigint, position int, ap_isu_id bigint, id bigint, direction_code string, "
    "edu_program_id string, edu_program_name string, faculty_name string, training_period string, "
    "selection_year string, disciplines_blocks string, block_count int, update_ts timestamp_ntz",
    key=("ap_isu_id",),
)
WP_DETAIL = Table(
    "stg.wp_detail",
    "id bigint, discipline_code string, title string, description string, structural_unit string, "
    "prerequisites string, discipline_sections string, bibliographic_reference string, outcomes string, "
    "certification_evaluation_tools string, expertise_status string, update_ts timestamp_ntz",
)

# The detail layer is typed: two history tables, the dimensions and two bridge tables.

MY_UP = Table(
    "dds.my_up",
    "id bigint, fetch_id bigint, position int, constr_id bigint, isu_id bigint, status string, labor int, "
    "year int, qualification string, update_ts timestamp_ntz",
    id_order=(*VERSION_ORDER, "position"),
)
DISC = Table(
    "dds.disc",
    "id bigint, fetch_id bigint, constr_id bigint, dir_constr_id bigint, dir_isu_id bigint, "
    "discipline_code bigint, status string, title string, description string, update_ts timestamp_ntz",
    id_order=(*VERSION_ORDER, "constr_id", "dir_constr_id"),
)
STATES = Table("dds.states", "code string, name string", key=("code",), unique=True)
LEVELS = Table(
    "dds.levels",
    "id bigint, code string, name string, training_period string",
    ("id",),
    unique=True,
)
DIRS = Table(
    "dds.dirs",
    "constr_id bigint, selection_year int, isu_id bigint, title string",
    key=("constr_id", "selection_year"),
    unique=True,
)
UNITS = Table(
    "dds.units",
    "faculty_id bigint, unit_title string",
    key=("faculty_id",),
    unique=True,
    max_lengths={"unit_title": 100},
)
EDITORS = Table(
    "dds.editors",
    "id bigint, username string, first_name string, last_name string, email string, isu_number string",
    key=("id",),
    unique=True,
    max_lengths={
        "username": 50,
        "first_name": 50,
        "last_name": 50,
        "email": 50,
        "isu_number": 6,
    },
)
FIELDS_OF_STUDY = Table("dds.directions", "direction_code string, direction_id bigint")
UP = Table(
    "dds.up",
    "id bigint, direction_id bigint, edu_program_id bigint, edu_program_name string, unit_id bigint, "
    "level_id bigint, level_name string, selection_year int",
    key=("id",),
    unique=True,
)
WP = Table(
    "dds.wp",
    "wp_id bigint, discipline_code bigint, wp_title string, wp_description string, wp_status string, "
    "state_name string, unit_id bigint",
)
WP_MARKUP = Table(
    "dds.wp_markup",
    "discipline_code bigint, id bigint, prerequisites string, outcomes string, prerequisites_cnt int, "
    "outcomes_cnt int",
)
WP_UP = Table("dds.wp_up", "up_id bigint, wp_id bigint")
WP_EDITOR = Table("dds.wp_editor", "wp_id bigint, editor_id bigint")

# Data marts read by the dashboard.

PLAN_STATUS_MART = Table(
    "cdm.up_wp_statuses",
    "edu_program_name string, selection_year int, unit_title string, level_name string, up_id bigint, "
    "state_name string, state_count bigint, annotated bigint",
)
UNIT_STATUS_MART = Table(
    "cdm.su_wp_statuses",
    "wp_id bigint, discipline_code bigint, wp_title string, state_name string, unit_title string, "
    "description_flag smallint, number_of_editors bigint",
)
TOOL_MART = Table(
    "cdm.evaluation_tools",
    "up_id bigint, edu_program_name string, level_name string, selection_year int, up_unit string, "
    "discipline_code bigint, wp_title string, disc_unit string, state_name string, tool_type string, "
    "tool_id bigint",
)
YEAR_MART = Table(
    "cdm.disc_by_year",
    "ap_isu_id string, op_title string, discipline_code string, disc_title string, description string, "
    "su_title string, prerequisites string, discipline_sections string, bibliographic_reference string, "
    "outcomes string, certification_evaluation_tools string, state_name string",
)
MARTS = (PLAN_STATUS_MART, UNIT_STATUS_MART, TOOL_MART, YEAR_MART)
DISCIPLINE_SKETCHES = Table(
    "cdm.discipline_sketches", "year int, period string, mentions bigint, sketch binary"
)

# Downstream reports: KPIs, trends and slices.

_DISCIPLINE_KPI_COLUMNS = "disciplines bigint, approved bigint, annotated bigint, approved_ratio double, annotated_ratio double"
_PLAN_KPI_COLUMNS = "plans bigint, approved bigint, incorrect bigint, approved_ratio double, incorrect_ratio double"

DASHBOARD = Table(
    "cdm.dashboard", "kpi string, hits bigint, total bigint, ratio double"
)
PLAN_TREND = Table("cdm.plan_trend", f"day date, {_PLAN_KPI_COLUMNS}")
ANNOTATION_TREND = Table(
    "cdm.annotation_trend",
    "day date, disciplines bigint, annotated bigint, ratio double",
)
APPROVAL_TREND = Table(
    "cdm.approval_trend",
    "day date, disciplines bigint, approved bigint, archived bigint, in_review bigint, rework bigint, "
    "in_progress bigint, ratio double",
)
MARKUP_TREND = Table(
    "cdm.markup_trend", "day date, codes bigint, marked bigint, ratio double"
)
PLANS_BY_SLICE = Table(
    "cdm.plans_by_slice", f"year int, slice string, member string, {_PLAN_KPI_COLUMNS}"
)
DISCIPLINES_BY_SLICE = Table(
    "cdm.disciplines_by_slice",
    f"slice string, member string, year int, {_DISCIPLINE_KPI_COLUMNS}",
)
TREND_BY_SLICE = Table(
    "cdm.trend_by_slice", f"week_start date, {DISCIPLINES_BY_SLICE.columns}"
)
TREND_BY_DIRECTION = Table(
    "cdm.trend_by_direction",
    f"week_start date, dir_constr_id bigint, selection_year int, isu_id bigint, title string, {_DISCIPLINE_KPI_COLUMNS}",
)
TREND_BY_EDITOR = Table(
    "cdm.trend_by_editor",
    f"week_start date, editor_id bigint, username string, first_name string, last_name string, {_DISCIPLINE_KPI_COLUMNS}",
)
TREND_BY_PLAN = Table(
    "cdm.discipline_trend_by_plan",
    f"week_start date, plan_id bigint, {_DISCIPLINE_KPI_COLUMNS}",
)
DAILY_FIGURES = Table(
    "cdm.daily_figures",
    "kpi string, day date, hits bigint, total bigint",
    key=("kpi", "day"),
)
RESTATEMENTS = Table(
    "cdm.restatements",
    "kpi string, day date, old_hits bigint, old_total bigint, new_hits bigint, new_total bigint, change string",
)
OFFICE_REPORT = Table(
    "cdm.office_report",
    "up_id bigint, edu_program_name string, discipline_code bigint, wp_title string, unit_title string, "
    "state_name string, description_flag int, prerequisites_cnt int, outcomes_cnt int, "
    "number_of_editors bigint, link string",
)
MISSING_MARKUP = Table("cdm.missing_markup", "selection_year int, missing bigint")
REPORTS = (
    DASHBOARD,
    PLAN_TREND,
    ANNOTATION_TREND,
    APPROVAL_TREND,
    MARKUP_TREND,
    PLANS_BY_SLICE,
    DISCIPLINES_BY_SLICE,
    TREND_BY_SLICE,
    TREND_BY_DIRECTION,
    TREND_BY_EDITOR,
    TREND_BY_PLAN,
    DAILY_FIGURES,
    OFFICE_REPORT,
    MISSING_MARKUP,
)
