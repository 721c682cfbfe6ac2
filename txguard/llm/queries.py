"""Corpus operators with their production settings, run over the tables in a data directory."""

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.llm import (
    bpe,
    harmonic_packing,
    licenses,
    near_duplicates,
    packing,
    pii,
    pii_labelers,
    pseudo_likelihood,
    quality,
    secret_scan,
    sharding,
)
from txguard.llm.corpus import read_documents
from txguard.llm.spans import summary_columns

SEQUENCE_TOKENS = 1024
SHARDS = 40
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def fit_quality_to_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> np.ndarray:
    """Fit the quality model, trusting documents labelled high quality and not labelled toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    trusted = labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    return quality.fit_log_ratios(docs, trusted)


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a model trained on the whole corpus."""
    docs = read_documents(spark, data_dir)
    return pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.train_masked_model(docs)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base rule matches."""
    docs = read_documents(spark, data_dir)
    findings = pii.find_pii(docs, pii.fit_pii_model(docs))
    return findings.select("doc_id", *summary_columns("spans", pii_labelers.BASE_KINDS))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary(tokenizer_path(RANK_FILE))
    return bpe.encode_and_decode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    docs = read_documents(spark, data_dir)
    chunks = packing.tokenize_and_split(
        docs, tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS
    )
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def harmonic_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position and checksum, with sequences packed independently per task."""
    docs = read_documents(spark, data_dir)
    chunks = harmonic_packing.chunk_documents(docs, tokenizer_path(WORD_TOKENIZER_FILE))
    checksum = F.crc32("ids").alias("ids_crc32")
    return harmonic_packing.pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    findings = secret_scan.find_secrets(read_documents(spark, data_dir))
    return findings.select("doc_id", *summary_columns("spans", secret_scan.BASE_KINDS))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.find_near_duplicates(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_documents(spark, data_dir)
    assessed = quality.assess_quality(
        docs, fit_quality_to_labels(spark, docs, data_dir)
    )
    return assessed.select(*assessed.drop("log_ratio").columns, "log_ratio")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum. Shards are balanced by byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    return sharding.assign_shards(
        read_documents(spark, data_dir), SHARDS, checksum
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document's paragraphs."""
    model = licenses.fit_license_model(spark)
    return licenses.scan_licenses(read_documents(spark, data_dir), model)
