"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row unit size copies target lines kept firsts node root bucket count length start ids "
    "offset label draw score names spans digest fingerprint place col _route _root"
).split()
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "pe"],
    "bb": ["sch", "ung", "ei", "ber", "ä", "tz", "en", "ach"],
    "cc": ["да", "но", "ст", "ри", "ов", "ка", "ли", "ем"],
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a ``(doc_id, text, lang, source)`` DataFrame, padding short rows with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in rows], pa.schema(COLUMNS)
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns to test for name collisions, each holding its own name as a literal."""
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in each column, blank and long texts, and duplicate rows and IDs."""
    rng = random.Random(5)
    duplicate_row = (6, generate_text(rng, 30), "aa", "web")
    return [
        (1, None, "aa", "web"),
        (2, "", None, "web"),
        (3, " \n\t\n", "aa", None),
        (4, generate_text(rng, 40_000), "aa", "books"),
        (
            5,
            "x" * 3_000 + " \U0001f600 É\0 " + generate_text(rng, 20, "bb"),
            "bb",
            "books",
        ),
        duplicate_row,
        duplicate_row,
        (7, generate_text(rng, 25, "bb"), "bb", "web"),
        (7, generate_text(rng, 35), "aa", "web"),
        (None, generate_text(rng, 20), "aa", "web"),
        (None, generate_text(rng, 22), None, None),
        (None, None, None, None),
        (-(2**63), "ka", "aa", ""),
    ]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` for a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
