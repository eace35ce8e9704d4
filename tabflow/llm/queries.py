"""The corpus operators as jobs of (spark, tables_dir) over the stored tables.

Tables are read from ``<tables_dir>/<name>.parquet``: ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, quality), ``pages`` (page_id, url) and ``embeddings`` (vec_id,
embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import (
    exact_dedup,
    hosts,
    minhash,
    mixing,
    packing,
    pii,
    pseudo_likelihood,
    quality_model,
    quality_rules,
    repair,
    simhash,
    whitening,
)
from tabflow.llm.storage import stored
from tabflow.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as it is."""
    return spark.read.parquet(table_path(tables_dir, name))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest and the positions of all spans."""
    return pii.personal_data_report(read(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of each document."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 4,096 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", tokens: bool = False) -> DataFrame:
    """Placement of the pieces of ``docs``, with a checksum of each piece's token ids.

    The tokenizer's file lies in the folder that TOKENIZER_DIR names.  With ``tokens`` the ids
    themselves are returned too, as ``packing.sequences`` needs them to build the sequences.
    """
    pieces = packing.tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), *["tokens"] * tokens)
    return packing.pack(stored(checked, "pieces"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one of its equal texts that stays."""
    return exact_dedup.duplicate_groups(read(spark, tables_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the fixed and the learnt quality rules keep."""
    return quality_rules.apply_quality_rules(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def pseudo_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's words are, given the words around them."""
    return pseudo_likelihood.score_documents(read(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its host's reputation."""
    return hosts.judge_pages(read(spark, tables_dir, "pages"), read(spark, tables_dir, "labels"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score and whether it passes."""
    return quality_model.classify_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def repaired_conversation_digests(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation, with a digest of its repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat_ws(":", t["role"], t["text"]))
    digest = F.sha2(F.array_join(lines, "\n"), 256)
    return repair.repair_conversations(turns, expected).withColumn("repaired_sha256", digest).drop("repaired")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's coordinates on the 32 strongest components, scaled to variance 1.

    A deviation beyond the range of long is null.
    """
    rows = whitening.whitened_components(read(spark, tables_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def alike_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of documents with nearly the same five-word shingles."""
    return minhash.near_duplicate_documents(read(spark, tables_dir, "documents"))
