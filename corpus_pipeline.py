"""Build packed training sequences from raw documents: filter, deduplicate lines and documents, mix, pack.

Each stage consumes the previous stage's output. Intermediate results are materialized as Parquet on shared
storage, so losing an executor never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.packing import packing_manifest
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.quality_model import train_quality_model
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.vocabulary import tokenizer_path
from tallyhouse.sources.storage import materialize, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and a classifier trained on ``labels``. Drop null and empty texts."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, drop documents that end up blank, and recompute ``n_chars``."""
    cleaned = drop_repeated_lines(docs, counts=False).filter(F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of three-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix. Each appears zero to three times and keeps its id."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest locating each chunk of each document copy in sequences of 1,024 tokens."""
    return packing_manifest(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``. Only the final stage's output is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))
