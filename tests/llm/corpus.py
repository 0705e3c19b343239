"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksieve.session import create_small_dataframe

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an el in or ust".split()

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "row_key",
    "row",
    "node",
    "size",
    "owner",
    "score",
    "kept",
    "spans",
    "matches",
    "quotes",
    "secrets",
    "count",
    "words",
    "digest",
    "payload",
    "statistics",
    "token_ids",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï çödé 日本語 😀 İstanbul ǅ",
    "nul\x00byte and no-break space\x1c\x85 here",
    "line\r\nline\r\n\nline\n",
    "x" * 30_000,
]


def prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + ["."]) for word in words)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, treating null as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Build ``(doc_id, text)`` rows, plus a duplicate and a null-id copy of the first row."""
    rows = list(enumerate(texts))
    return [*rows, rows[0], (None, rows[0][1])]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = create_small_dataframe(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return with_conflicting_columns(df.coalesce(3))


def to_multiset(rows: Iterable) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows))
