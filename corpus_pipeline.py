"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage consumes the output of the previous one. ``run`` materializes every result as Parquet
in the cluster's shared directory, so losing an executor recomputes at most part of one stage.
Supports null, empty and very long texts, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.llm import near_duplicates, packing, pii, quality, queries
from txguard.llm.corpus import read_documents
from txguard.sources.scratch import materialize, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and low-quality documents. Null and empty texts count as short."""
    return quality.filter_by_quality(
        docs, queries.fit_quality_to_labels(spark, docs, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster, dropping exact duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and credentials, and recompute ``n_chars`` if present. Null texts stay null."""
    redacted_df = pii.redact_pii(docs, pii.fit_pii_model(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids, sequence id and offset.

    A null text is encoded as just the end-of-text token.
    """
    tokenizer_path = queries.tokenizer_path(queries.TOKENIZER_FILE)
    pieces_df = packing.tokenize_and_split(
        docs, tokenizer_path, queries.SEQUENCE_TOKENS
    )
    checksummed_df = pieces_df.withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_pieces(checksummed_df, queries.SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final output."""
    docs = read_documents(spark, sf_dir)
    with temporary_tables(spark):
        for stage_number, (name, stage) in enumerate(PIPELINE_STAGES, 1):
            docs = materialize(
                stage(spark, docs, sf_dir),
                name,
                keep=stage_number == len(PIPELINE_STAGES),
            )
    return docs
