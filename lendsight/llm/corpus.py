"""Corpus table reader, row keys and text column helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_key() -> Column:
    """Build a non-null key that identifies a document even if ``doc_id`` is duplicated or null.

    Keys sort by ``doc_id``, nulls last. Rows with the same id and text are the same document.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible across trillions of rows."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def sanitized_text() -> Column:
    """Return tokenizer-safe ``text``: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def update_char_counts(documents: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast("long"))
