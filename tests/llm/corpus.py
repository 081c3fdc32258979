"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.sources.tables import create_small_table

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "ka lo mi nu pe ra si to ve zé".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row size value values count start end before draw shard position kept host digest body "
    "language cleaned name group cell n"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    placeholder = F.create_map(F.lit("made"), F.lit("up"))
    return df.withColumns(
        {name: placeholder for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(id, text[, lang[, source]])`` rows and add conflicting columns."""
    padded_rows = [(*row, *("xx", "web")[len(row) - 2 :]) for row in rows]
    return with_conflicting_columns(create_small_table(spark, padded_rows, SCHEMA))


def odd_rows(first_id: int) -> list[tuple]:
    """Return edge cases: nulls in each column, blank and very long text, a duplicate row and id."""
    duplicate_row = (first_id + 5, generate_text(first_id + 5, 60), "xx", "web")
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "xx", "web"),
        (first_id + 2, " \t\n\x0b\x0c\r", "xx", "web"),
        (first_id + 3, generate_text(first_id + 3, 20_000), "xx", "web"),
        (first_id + 4, generate_text(first_id + 4, 60), None, None),
        duplicate_row,
        duplicate_row,
        (first_id + 6, "a " + generate_text(first_id + 6, 60), "xx", "web"),
        (first_id + 6, "b " + generate_text(first_id + 7, 60), "xx", "web"),
        (None, generate_text(first_id + 8, 60), "xx", "web"),
    ]


def deduplicate_by_id(rows: list[tuple]) -> dict[int, tuple]:
    """Map each non-null id to its row with the lexicographically greatest text."""
    rows_with_id = [row for row in rows if row[0] is not None]
    return {row[0]: row for row in sorted(rows_with_id, key=lambda row: row[1] or "")}
