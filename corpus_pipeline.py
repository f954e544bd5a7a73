"""Filter, deduplicate, tokenize and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All
stages except the last preserve the `documents` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cabstand.llm.near_duplicates import NearDuplicates
from cabstand.llm.packing import assemble_sequences, pack_documents
from cabstand.llm.quality_rules import QualityRules
from cabstand.llm.queries import (
    load_packing_encoder,
    read_documents,
    train_quality_classifier,
)
from cabstand.llm.repeated_spans import strip_repeated_text
from cabstand.llm.runtime import checkpoint_rows
from cabstand.session import build_session


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a quality classifier on the dataset's labels and keep documents predicted as good."""
    return train_quality_classifier(spark, data_dir).keep_good(docs)


def filter_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the length, repetition and content-ratio rules."""
    return QualityRules.fit(docs).keep_content(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return NearDuplicates().keep_one_per_class(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove spans of 200 bytes or more that occur more than once in the corpus."""
    return strip_repeated_text(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each a position in a 2,048-token sequence."""
    return pack_documents(docs, load_packing_encoder())


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to Parquet."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = checkpoint_rows(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Write the padded sequences of a dataset folder's documents as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "dataset", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that doesn't exist yet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.dataset)).write.parquet(args.output)


if __name__ == "__main__":
    main()
