"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the full output of the previous one. All but the last return unmodified rows of
``documents``, including any extra columns regardless of name. Texts are never truncated, a null id
is treated like any other id, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.corpus import read_table
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.linking import SimilarityRule
from riskloom.llm.mixing import SourceMixer
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.quality import filter_by_quality
from riskloom.llm.queries import (
    train_quality_model,
    round_trip_token_files,
    plan_weighted_mix,
)
from riskloom.session import build_session
from riskloom.sources.folders import unique_name
from riskloom.sources.scratch import (
    application_scratch_folder,
    scratch_path,
    scratch_scope,
)

# Output directory for token files. If unset, the files only last for the application's lifetime.
TOKEN_DIR_CONFIG_KEY = "spark.riskloom.tokenFolder"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Only the text is scored, so duplicate rows are kept or dropped together, as are all null and
    empty texts.
    """
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (at least 80% similarity on 5-word shingles).

    A single copy of the document with the smallest id is kept. Null and blank texts are all kept.
    """
    return drop_near_duplicates(docs, SimilarityRule(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target weight.

    A null source is treated as a separate source. Null and blank texts have no words but are
    sampled like any other. Duplicate rows are counted individually and selected together.
    """
    mixer = SourceMixer(docs)
    return mixer.apply(plan_weighted_mix(mixer))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each stored document with its position and checksum.

    A null or empty text encodes to just the end-of-document token. Duplicate rows are written once
    per occurrence.
    """
    temp_dir = f"{application_scratch_folder(spark).path}/{unique_name('tokens')}"
    return round_trip_token_files(docs, spark.conf.get(TOKEN_DIR_CONFIG_KEY, temp_dir))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "token_dir", help="a new folder on shared storage for the token files"
    )
    args = parser.parse_args()
    spark = build_session(
        "corpus pipeline", settings={TOKEN_DIR_CONFIG_KEY: args.token_dir}
    )
    token_index = run(spark, args.data_dir)
    token_index.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
