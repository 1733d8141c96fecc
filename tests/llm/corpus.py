"""Small synthetic corpora and a pure-Python reference for the operators' word tokenization."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    a.b block chunk content copies count deleted document draw each fingerprint group kept label
    length original payload piece place range rank rate recipe rest row row_key rows score shard
    size slot start target text_hash tie_break trains weight
""".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate synthetic text with a few common words and many rare ones."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("etaoinshrd"[int(digit)] for digit in str(n)) for n in word_ids
    )


LONG_TEXT = generate_text(1, 700_000)

EDGE_CASE_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog", "web"),
    (2, "the QUICK brown fox jumps over the lazy dog", "web"),
    (2, "the QUICK brown fox jumps over the lazy dog", "web"),
    (3, None, "web"),
    (4, "", None),
    (5, " \t\r\n\x0b\x0c ", "books"),
    (6, "Émile ÉMILE émile İ ẞ 漢字 🙂", "books"),
    (7, "émile ÉMILE émile İ ẞ 漢字 🙂", "Books"),
    (8, "one", None),
    (8, "one  two\n", "web"),
    (None, "a text without an id", "web"),
    (None, "one", "books"),
    (None, None, None),
    (-9, "x" * 70_000, ""),
    (2**62, LONG_TEXT, "books"),
    (10, LONG_TEXT + " and one more", "web"),
]


def make_df(spark: SparkSession, rows: list[tuple], schema: str = SCHEMA) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    return df.select("*", *(lit("clash").alias(name) for name in CLASHING_NAMES))


def numbered(texts: list[str | None]) -> list[tuple]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
