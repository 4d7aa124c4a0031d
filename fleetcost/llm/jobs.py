"""Corpus jobs over a folder of tables; each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.llm.alignment import align_tokenizers
from fleetcost.llm.line_dedup import drop_repeated_lines
from fleetcost.llm.mixing import sample_to_targets
from fleetcost.llm.ngram_join import similar_groups
from fleetcost.llm.packing import pack, packed_sequences, token_pieces
from fleetcost.llm.quality import assess_quality
from fleetcost.llm.secrets import CERTAIN, find_secrets, span_text
from fleetcost.llm.token_records import read_token_records, write_token_records
from fleetcost.llm.top_k import bit_sliced_index, quantised, top_k
from fleetcost.session import scratch_path
from fleetcost.sources.sinks import staged


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records and check them: position, length and checksum of each, read back."""
    folder = scratch_path(spark, "token-records")
    write_token_records(_documents(spark, tables_dir), folder)
    return read_token_records(spark, folder).select(
        F.col("key").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in packed sequences of 2048 tokens, with the checksum of its ids there."""
    sequences = packed_sequences(pack(token_pieces(_documents(spark, tables_dir), compress=True), ["doc_id", "piece"]))
    ids = lambda p: F.substr("ids", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int"))
    pieces = F.transform("pieces", lambda p: F.struct(p.alias("at"), F.crc32(ids(p)).alias("ids_crc32")))
    return sequences.select("sequence_id", F.explode(pieces).alias("p")).select(
        "p.at.doc_id", "p.at.piece", "p.at.start", "p.at.length", "p.ids_crc32", "sequence_id", "p.at.offset")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sampled to the target shares, with the probability of each."""
    return sample_to_targets(_documents(spark, tables_dir)).select("doc_id", "source", "lang", "topic", "tokens", "probability")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document's shingle set and the group of similar documents it belongs to."""
    return similar_groups(_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traits, probability of good quality and verdict for each document."""
    return assess_quality(_documents(spark, tables_dir))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the runs of lines that stand earlier in the corpus."""
    return drop_repeated_lines(_documents(spark, tables_dir)).select("doc_id", "text", "n_lines_deleted")


def secrets_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document. A source's texts in one language are taken as a repository, the source as its owner."""
    found = find_secrets(_documents(spark, tables_dir), repository=F.concat_ws("/", "source", "lang"), owner=F.col("source"))
    base = F.filter("spans", lambda s: s["kind"] < len(CERTAIN))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{name}") for kind, name in enumerate(CERTAIN)]
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece tokenizer correspond in each document."""
    return align_tokenizers(_documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product, in steps of 1/64, for every twentieth vector."""
    vectors = staged(quantised(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), scale=64), "quantised-vectors")
    return top_k(staged(bit_sliced_index(vectors), "bit-slices"), vectors.where("vec_id % 20 = 0"))
