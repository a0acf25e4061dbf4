"""Column expressions for the university's plan and discipline business rules."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at, when

from curricle.functions.scalars import is_true
from curricle.vocabulary import REQUIRED_CREDITS, IN_PROGRESS, STATE_NAMES, VERIFIED


def state_code(status_col: str) -> Column:
    """Return a discipline's state code, defaulting to in progress for an unknown or null status."""
    return when(col(status_col).isin(*STATE_NAMES), col(status_col)).otherwise(
        IN_PROGRESS
    )


def state_name(status_col: str) -> Column:
    """Return the dashboard label for a discipline's state."""
    return _decode(state_code(status_col), STATE_NAMES)


def is_verified(status_col: str) -> Column:
    """Check whether a plan is approved. The status must match exactly."""
    return col(status_col).eqNullSafe(VERIFIED)


def has_incorrect_credits(
    qualification_col: str,
    credits_col: str,
    required_credits: Mapping[str, int] = REQUIRED_CREDITS,
) -> Column:
    """Check whether the credit total differs from the qualification's requirement; false if either is missing."""
    return is_true(
        col(credits_col) != _decode(col(qualification_col), required_credits)
    )


def _decode(code: Column, mapping: Mapping[str, str | int]) -> Column:
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), code
    )
