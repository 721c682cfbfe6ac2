"""Verify the queries' digest columns against reference libraries. All credentials are synthetic."""

import hashlib
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    enumerate_texts,
    generate_text,
    get_tokenizer_path,
)
from tests.llm.test_bpe import load_reference_encoder
from txguard.llm import queries

TEXTS = [
    None,
    generate_text(1, 900),
    "é token = abcdefghijkl to jo@example.org, 0123456789abcdef 10.0.0.1",
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, enumerate_texts(TEXTS)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def ids():
    encode = load_reference_encoder(get_tokenizer_path(queries.RANK_FILE))
    return [encode(text or "") for text in TEXTS]


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_token_digests(spark, data_dir, ids):
    assert sorted(map(tuple, queries.bpe_round_trip(spark, data_dir).collect())) == [
        (
            doc_id,
            len(ids[doc_id]),
            sha256(" ".join(map(str, ids[doc_id]))),
            sha256(text),
        )
        for doc_id, text in enumerate(TEXTS)
    ]


def test_piece_checksums(spark, data_dir, ids):
    pieces = queries.packing_manifest(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids)) + len(ids)
    for piece in pieces:
        doc_tokens = np.array([*ids[piece.doc_id], 2], "<u4")
        assert piece.ids_crc32 == zlib.crc32(
            doc_tokens[piece.start : piece.start + piece.length]
        )


def test_text_checksums(spark, data_dir):
    checksums = (
        queries.shard_manifest(spark, data_dir).select("doc_id", "text_crc32").collect()
    )
    assert dict(checksums) == {
        doc_id: zlib.crc32((text or "").encode()) for doc_id, text in enumerate(TEXTS)
    }


def test_span_digests(spark, data_dir):
    expected = {
        queries.secret_report: "assign:2:22,hex:42:58",
        queries.personal_data_report: "email:26:40,ip:59:67",
    }
    for report, spans in expected.items():
        digests = report(spark, data_dir).select("doc_id", "base_sha256").collect()
        assert dict(digests) == {0: sha256(""), 1: sha256(""), 2: sha256(spans)}
