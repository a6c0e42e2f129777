"""Builders for small test corpora. All data is synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that operators use for their own intermediate and result columns.
COLLIDING_COLUMNS = (
    "action bucket class_id digest doc draw found hash ids item kept key labels line lines numbers "
    "partition position range_no rank_in_group rule score set shard shingles size slot start "
    "targets tie token toxic votes weight words"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\n \r\n",
    "1234 ... 5678 !",
    "word",
    "nul\x00byte and\u00a0odd \u2003 spaces\u2028 \x0b here \x85 too  \n  ",
    "İSTANBUL straße ΣΊΣΥΦΟΣ 日本語 のテキスト 🎉 cafe\u0301 à la",
    "x" * 300_000,
    "\n" * 70_000,
    "again and " * 40_000,
)


def generate_words(seed: int, count: int, vocab_size: int = 50_000) -> list[str]:
    """Generate random words. Short texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def tokenize_text(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_documents_df(spark, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (ID, text) rows and add the `COLLIDING_COLUMNS`."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return with_colliding_columns(docs_df)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit("mine")))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the enumerated `EDGE_CASE_TEXTS`, a duplicated long row (ID 100) and a null-ID row."""
    long_text = " ".join(generate_words(0, 60_000))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, long_text),
        (100, long_text),
        (None, "a text that has no id at all"),
    ]
