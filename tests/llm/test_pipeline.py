"""All addresses and credentials in these tests are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_documents_df,
    edited,
    enumerate_texts,
    generate_text,
    get_tokenizer_path,
)


def store(spark, data_dir: str, rows: list, trusted_ids: range) -> None:
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.range(trusted_ids.start, trusted_ids.stop).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels.union(spark.sql("VALUES (NULL, 1, 0), (0, NULL, NULL)")).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_pipeline_applies_every_stage(spark, folder):
    clean_texts = [generate_text(seed) for seed in range(40)]
    pii_text = f"{generate_text(50)} jo@example.org {generate_text(51)} password=made-up-for-a-test {generate_text(52)}"
    rejected_texts = [
        clean_texts[0],
        edited(clean_texts[1], 1, 0),
        " | ".join(generate_text(60).split()),
        "too short",
        None,
    ]
    store(
        spark,
        folder,
        enumerate_texts([*clean_texts, pii_text, *rejected_texts])
        + [(2, clean_texts[2])],
        range(30),
    )
    pieces = corpus_pipeline.run(spark, folder).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    texts = [
        tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist()) for row in pieces
    ]
    redacted = pii_text.replace("jo@example.org", "[EMAIL]")
    assert texts == [
        *clean_texts,
        redacted.replace("made-up-for-a-test", "[CREDENTIAL]"),
    ]


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, folder):
    store(spark, folder, EDGE_CASE_ROWS, range(5, 9))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), expected_count in zip(filter_stages, (6, 8, 13), strict=True):
        result = stage(spark, docs, folder)
        assert result.dtypes == docs.dtypes and result.count() == expected_count
    minimal_df = docs.select("doc_id", "text")
    assert (
        corpus_pipeline.mask_personal_data(spark, minimal_df, folder).columns
        == minimal_df.columns
    )
    first_pieces = (
        pack_stage(spark, docs, folder).filter("piece = 0").select("doc_id").collect()
    )
    assert normalize_rows(first_pieces) == normalize_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )


def test_empty_corpus(spark, folder):
    store(spark, folder, [], range(0))
    assert corpus_pipeline.run(spark, folder).collect() == []
