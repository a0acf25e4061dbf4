"""Default parameters for the predefined queries, based on the 2023 reporting period."""

from datetime import date, datetime

INTAKE_YEAR = 2023
CURRENT_ACADEMIC_YEAR = "2022/2023"
NEXT_ACADEMIC_YEAR = "2023/2024"

# The most recent intake years whose students have graduated.
LAST_GRADUATED_BACHELORS = 2018
LAST_GRADUATED_MASTERS = 2020

# Start date of the second run in queries that simulate two consecutive runs.
SECOND_QUARTER_START = date(2023, 4, 1)

DELIVERY_CUTOFFS = tuple(date(2023, month, 1) for month in range(2, 6))
MONTH_STARTS = tuple(datetime(2023, month, 1) for month in range(2, 8))
