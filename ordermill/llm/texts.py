"""Column expressions and frame helpers the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a maximal run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Or, where only letters and digits matter, a run of those and of characters beyond ASCII.
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# For bytes.translate: lower-cases A-Z and turns everything but ASCII letters, digits and
# bytes of characters beyond ASCII into a space.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """CRC-32 of the id's text, modulo `buckets`; a missing id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % buckets


def drawn(key: Column, rows: int, limit: int) -> Column:
    """Whether a row is one of about `limit` among `rows`, by its 64-bit hash `key`."""
    return key < (limit << 64) // rows - (1 << 63) if rows > limit else F.lit(True)


def spare_name(df: DataFrame, name: str) -> str:
    """`name`, or with as many underscores before it as it takes to be no column of `df`."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_row_number(df: DataFrame, name: str) -> DataFrame:
    """`df` with a unique number per row, checkpointed so that the numbers stay the same
    when the rows are read again, also after an executor is lost."""
    return df.withColumn(name, F.monotonically_increasing_id()).checkpoint()
