"""Format-preserving PII pseudonymization using only built-in Spark functions."""

import hashlib
import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.reuse import built_once
from lendsight.llm.corpus import read_corpus, update_char_counts
from lendsight.llm.feistel import permute
from lendsight.llm.frames import let
from lendsight.llm.personal_formats import (
    STANDARD_FORMATS,
    PiiFormat,
    extract_matches,
    replace_matches,
)

SECRET_CONF_KEY = "spark.lendsight.pseudonyms.secret"

_DEMO_SECRET = "for trying things out"


def pseudonymize(
    documents: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = STANDARD_FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Replace each valid PII value in ``text`` with another valid value in the same format.

    The mapping is a permutation that depends only on ``secret``. Equal values get equal pseudonyms
    across documents and runs, distinct values never collide, and ``inverse`` restores the originals.
    Values that fail validation, such as a card number with a wrong check digit, are left unchanged.
    No shuffle or lookup table is needed. Query plans contain a key derived from the secret, so
    event logs are as sensitive as the secret itself.

    Returns one row per input row, including duplicates; null and empty texts are unchanged.
    ``n_chars`` is recomputed, ``n_pseudonyms`` is added or replaced, and other columns pass through.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    with_replacements = documents.select(
        F.struct("*").alias("row"),
        _replace_pii(key, tuple(formats), inverse).alias("new"),
    )
    row = F.col("row").withField("text", F.col("new.text"))
    row = row.withField("n_pseudonyms", F.col("new.count"))
    return update_char_counts(
        with_replacements.select(row.alias("row")).select("row.*")
    )


@built_once
def _replace_pii(key: str, formats: tuple[PiiFormat, ...], inverse: bool) -> Column:
    text = F.col("text")
    pii_pattern = r"(?<![\p{L}\d_])(?:" + "|".join(fmt.pattern for fmt in formats) + ")"

    def pseudonymize_value(value: Column, fmt: PiiFormat) -> Column:
        format_key = F.lit(f"{key}|{fmt.kind}")
        symbols = permute(fmt.symbols(value), fmt.radices(value), format_key, inverse)
        pseudonym = let(symbols, lambda permuted: fmt.write(value, permuted))
        return F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), pseudonym)
        )

    def build_replacement(value: Column) -> Column:
        pseudonym = F.coalesce(*(pseudonymize_value(value, fmt) for fmt in formats))
        return F.struct(value.alias("old"), pseudonym.alias("new"))

    def apply_replacements(replacements: Column) -> Column:
        new_values = F.transform(
            replacements, lambda pair: F.coalesce(pair["new"], pair["old"])
        )
        count = F.size(F.filter(replacements, lambda pair: pair["new"].isNotNull()))
        new_text = F.when(
            count > 0, replace_matches(text, pii_pattern, new_values)
        ).otherwise(text)
        return F.struct(new_text.alias("text"), count.alias("count"))

    # Every PII value contains a digit or "@", which is far cheaper to check than the full pattern.
    matches = F.when(
        text.rlike("[0-9@]"), extract_matches(text, pii_pattern)
    ).otherwise(F.array())
    return let(F.transform(matches, build_replacement), apply_replacements)


def get_session_secret(spark: SparkSession) -> str:
    """Read ``SECRET_CONF_KEY`` from the session, or warn and fall back to a public demo secret."""
    secret = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONF_KEY} is unset: anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return secret or _DEMO_SECRET


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with personal numbers, dates and email addresses pseudonymized."""
    return pseudonymize(
        read_corpus(spark, data_dir, "documents"), get_session_secret(spark)
    )
