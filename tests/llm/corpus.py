"""Small synthetic corpora with common edge cases."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "document text_hash row key count score line position tree leaks spans removed kept n_dropped n_shingles "
    "component_id lang_pred toxic_score length piece ids start learn features rank node kind value"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "nu", "ré", "sta", "ti", "vo"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> Rows:
    """Return rows with null, empty, blank and very long texts, null, duplicate and extreme ids, and a duplicate row."""
    duplicate_row = (first_id + 4, generate_text(9101, 80))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n\v\f\r"),
        (first_id + 3, generate_text(9102, 90_000)),
        duplicate_row,
        duplicate_row,
        (first_id + 5, generate_text(9103, 60)),
        (first_id + 5, generate_text(9104, 60)),
        (None, generate_text(9105, 60)),
        (None, None),
        (2**63 - 1, "😀 İß\x00 é  end"),
        (-(2**63), "x"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with three partitions and a column for each name in `COLLIDING_COLUMNS`."""
    df = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return df.withColumns({name: lit("theirs") for name in COLLIDING_COLUMNS})


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
