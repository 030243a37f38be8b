"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ÉÉ ßİ  😀\x00 \x1c end ",
    "a  A\na",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label draw size plan stratum copy rank row_key fingerprint leader digest learnt found "
    "key count content payload vector is_training row_no"
).split()

_SYLLABLES = "an ble ed er he in ly nd on or ou re sh st th ti".split()


def generate_prose(n_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    row_dicts = (dict(zip(("doc_id", "text", "source"), row)) for row in rows)
    return make_dataframe(spark, row_dicts, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: list, *ignored_columns: str) -> bool:
    return all(
        row[name] == "theirs"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in ignored_columns
    )
