"""Turns raw documents into packed training sequences, in five stages.

Each stage is written and read again before the next one starts, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.llm.line_dedup import drop_repeated_lines
from fleetcost.llm.mixing import sample_to_targets
from fleetcost.llm.ngram_join import keep_one_of_each_group
from fleetcost.llm.packing import pack, packed_sequences, token_pieces
from fleetcost.llm.quality import drop_low_quality
from fleetcost.sources.sinks import staged


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules accept."""
    return drop_low_quality(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that stand earlier in the corpus; those left empty go."""
    kept = drop_repeated_lines(docs).where("n_lines_deleted = 0 OR text <> ''")
    length = F.when(F.col("n_lines_deleted") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample that meets the target shares of sources, languages and topics."""
    return sample_to_targets(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of up to 2048 token ids, with the pieces of documents that each holds."""
    return packed_sequences(pack(token_pieces(docs, compress=True), ["doc_id", "piece"]))


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("mixing to target weights", mixed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
