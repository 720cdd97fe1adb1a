"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "found",
        "_found",
        "loss",
        "lines",
        "kept",
        "row",
        "page",
        "bitmap",
        "text_hash",
        "dropped",
    ),
    *(
        "leak",
        "won",
        "token",
        "size",
        "words",
        "position",
        "n_rows",
        "_salt",
        "count",
        "odd.name",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "x",
    "É\xa0é \U0001f600 \x00 İ",
    "w" * 70_000,
)


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and all of ``CONFLICTING_COLUMNS``."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id BIGINT, text STRING")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(rows: Iterable[Row]) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged in every row."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, some longer than eight bytes."""
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [f"{'wörterbuch' * (word_id % 3)}w{word_id}" for word_id in word_ids]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + n_removed] = generate_words(rng, n_added)
    return words


def assign_random_ids(
    rng: random.Random, texts: Iterable[list[str] | str | None]
) -> dict:
    """Map random ids to texts. Ids may be negative, and nonzero ids exceed 32 bits."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    ids = rng.sample(range(-len(texts), 3 * len(texts)), len(texts))
    return {base_id << 33: text for base_id, text in zip(ids, texts)}


def tokenize(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()
