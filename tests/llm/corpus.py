"""Small test corpora. All texts, addresses, numbers and credentials are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# The operators' intermediate and output column names, plus some names that need quoting.
CONFLICTING_COLUMNS = (
    "doc ref id draw count copy first bucket before place arrival size stratum copies target "
    "weight rank level node root leader sketch bands score quality features tokens found ngram "
    "word length start ids order instance span point cell bound turns segments outcome a.b"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_cols`, each with its own name as a literal value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_cols])
    )


def has_clashing_columns(row: dict) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int) -> str:
    """Generate synthetic text with a few frequent words and a long tail of rare ones."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa té vo wi zu bar dün".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(length)
    )


def spoiled(seed: int, length: int) -> str:
    """Generate low-quality text by applying one of four corruptions, selected by `seed`."""
    clean_words = prose(seed, length).split()
    return [
        " ".join(f"{word}###" for word in clean_words),
        " ".join(f"{word.upper()}!!" for word in clean_words),
        " | ".join(clean_words),
        " ".join(clean_words[:1] * length),
    ][seed % 4]


# Nulls in every column, empty and very long texts, unusual characters, and duplicate rows and ids.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "web"),
    (None, "a text without an id", "web"),
    (None, None, None),
    (4, "the same row twice", "books"),
    (4, "the same row twice", "books"),
    (4, "and its id with another text", "books"),
    (-5, "\ufeffnaïve 😀 no break \x00 ẞ <|endoftext|>", "é"),
    (2**63 - 1, prose(1, 150_000), "web"),
]
