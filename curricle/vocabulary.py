"""University reference data: discipline states, degree levels and credit requirements."""

from typing import NamedTuple

# Discipline review state codes, mapped to their dashboard labels:
# approved, archived, in review, sent back for rework, in progress.
STATE_NAMES = {
    "AC": "одобрено",
    "AR": "архив",
    "EX": "на экспертизе",
    "RE": "на доработке",
    "WK": "в работе",
}
APPROVED, ARCHIVED, IN_REVIEW, REWORK, IN_PROGRESS = STATE_NAMES

# The status of an approved study plan.
VERIFIED = "verified"


class DegreeLevel(NamedTuple):
    """A degree level; `training_period` is the number of years of study, in the registry's format."""

    id: int
    code: str
    name: str
    training_period: str


MASTER = DegreeLevel(1, "master", "магистратура", "2")
BACHELOR = DegreeLevel(2, "bachelor", "бакалавриат", "4")
SPECIALIST = DegreeLevel(3, "specialist", "специалитет", "5")
LEVELS = (MASTER, BACHELOR, SPECIALIST)

# Total credits required for a plan, by qualification. Other qualifications have no requirement.
REQUIRED_CREDITS = {BACHELOR.code: 240, MASTER.code: 120}
