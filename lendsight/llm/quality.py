"""An interpretable, rule-based quality classifier over text statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.llm.corpus import read_corpus
from lendsight.llm.frames import let
from lendsight.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from lendsight.session import pinned, scratch_scope

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.5


def text_statistics(text: Column) -> Column:
    """Return a struct of language-agnostic text features; all are 0 for null or empty text."""
    text = F.coalesce(text, F.lit(""))

    def count_chars_excluding(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[{char_class}]+", ""))

    def compute_features(parsed: Column) -> Column:
        n_chars = parsed["length"]
        n_words = F.size(parsed["words"])
        n_lines = F.size(parsed["lines"])
        features = {
            "characters": n_chars,
            "words": n_words,
            "characters_per_word": F.try_divide(n_chars, n_words),
            "words_per_line": F.try_divide(n_words, n_lines),
            "distinct_word_share": F.try_divide(
                F.size(F.array_distinct(parsed["words"])), n_words
            ),
            "distinct_line_share": F.try_divide(
                F.size(F.array_distinct(parsed["lines"])), n_lines
            ),
            "capital_share": F.try_divide(parsed["capitals"], n_chars),
            "digit_share": F.try_divide(parsed["digits"], n_chars),
            "symbol_share": F.try_divide(parsed["symbols"], n_chars),
        }
        return F.struct(
            *(F.coalesce(features[name], F.lit(0.0)).alias(name) for name in features)
        )

    parsed_text = F.struct(
        F.length(text).alias("length"),
        F.array_remove(F.split(text, r"\s"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        count_chars_excluding(r"^\p{Lu}").alias("capitals"),
        count_chars_excluding("^0-9").alias("digits"),
        count_chars_excluding(r"\p{L}\s.,'\p{M}0-9").alias("symbols"),
    )
    return let(parsed_text, compute_features)


def is_held_out() -> Column:
    """Return true for the third of IDs hashed into the test split, and false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_quality_rules(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Fit a model for ``labels.quality`` on at most ``max_rows`` documents, sampled by ID hash.

    Labels other than 0 and 1, null IDs and labels without a matching document are ignored. Rows are
    deduplicated, and a document with both labels counts once per label. With no training data,
    the model scores every text 0.5.
    """
    sample_key = F.xxhash64("doc_id")
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .distinct()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key, "label")
        .limit(max_rows)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", text_statistics(F.col("text")).alias("statistics"))
        .distinct()
        .orderBy(sample_key, "label", "statistics")
        .limit(max_rows)
    )
    with scratch_scope(documents.sparkSession):
        return fit_rule_ensemble(pinned(examples))


def with_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted``, both computed from ``text`` only.

    Runs as a single projection with no Python UDFs and returns one row per input row, including
    duplicates. Null text is scored as empty, a score of exactly ``MIN_SCORE`` predicts 1, and all
    other columns pass through.
    """
    scored = documents.withColumn("score", _score(model))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def filter_by_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return the rows for which ``with_quality`` predicts 1, with their columns unchanged."""
    return documents.filter(_score(model) >= MIN_SCORE)


def _score(model: RuleEnsemble) -> Column:
    return model.probability(text_statistics(F.col("text")))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out test split."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    documents = read_corpus(spark, data_dir, "documents")
    scored = with_quality(
        documents, fit_quality_rules(documents, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
