"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. Every stage except the last preserves its input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lendsight.llm.corpus import read_corpus
from lendsight.llm.line_dedup import drop_similar_lines
from lendsight.llm.near_dedup import drop_near_duplicates
from lendsight.llm.packing import pack_for_pretraining
from lendsight.llm.pseudonyms import pseudonymize, get_session_secret
from lendsight.llm.quality import fit_quality_rules, filter_by_quality, training_labels
from lendsight.session import build_session, pinned


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit quality rules on the labelled documents and drop the documents that fail them."""
    return filter_by_quality(
        docs, fit_quality_rules(docs, training_labels(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones and drop any documents left empty."""
    return drop_similar_lines(docs, keep_emptied=False).to(docs.schema)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def protect_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal numbers, dates and email addresses."""
    return pseudonymize(docs, get_session_secret(spark)).to(docs.schema)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 1,024 tokens."""
    return pack_for_pretraining(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("pseudonyms", protect_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pinned(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
