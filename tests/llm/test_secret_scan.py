"""All credentials in these tests are synthetic."""

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_documents_df,
    enumerate_texts,
)
from txguard.llm.secret_scan import RULES, find_secrets
from txguard.llm.trigram_index import FULL_SCAN, TrigramIndex, regex_to_query

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_full_scan(spark):
    rng = random.Random(1)
    parts = [
        "PassWord",
        "token",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "é🙂",
    ]
    parts += ["AKIA", "ABCDEFG", "0123abcd", "x"]
    rows = (
        enumerate_texts(["".join(rng.choices(parts, k=16)) for _ in range(2000)])
        + EDGE_CASE_ROWS
    )
    result = find_secrets(create_documents_df(spark, rows)).collect()
    spans = (
        (row.doc_id, [tuple(s)[:3] for s in row.spans if s.base]) for row in result
    )
    assert normalize_rows(spans) == normalize_rows(
        (i, find_reference_spans(text)) for i, text in rows
    )


def test_detects_provider_specific_formats(spark):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github": "see ghp_" + "Z" * 36,
        "slack": "xoxb-" + "Z" * 12,
        "stripe": "sk_live_" + "Z" * 20,
        "google": "AIza" + "Z" * 35,
        "jwt": ".".join(["eyJ" + "Z" * 9] * 3),
        "bearer": "Authorization: Bearer " + "Z" * 24,
        "url_password": "postgres://someone:madeup@example.org/db",
    }
    result = find_secrets(
        create_documents_df(spark, enumerate_texts(list(texts.values())))
    ).orderBy("doc_id")
    assert [[s.kind for s in row.spans] for row in result.collect()] == [
        [kind] for kind in texts
    ]


def test_only_rules_without_trigrams_require_full_scan():
    assert [
        rule.kind for rule in RULES if regex_to_query(rule.pattern) == FULL_SCAN
    ] == ["hex"]
    query = regex_to_query("(?i)api_?key=[0-9]+")
    index = TrigramIndex(query.trigrams())
    index.load(pa.array(["an APIKEY=1", "api", "key=", "api_key=x", ""]))
    assert index.search(query).tolist() == [0, 3]


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "ab", "abc", "B", "é", "[ab]", "[^a]", ".", r"\b", "(?=a)"]),
    lambda inner: st.tuples(
        st.sampled_from(
            ["{}{}", "(?:{}|{})", "(?:{})?{}", "(?:{})+{}", "{}(?:{})*", "(?i:{}){}"]
        ),
        inner,
        inner,
    ).map(lambda parts: parts[0].format(*parts[1:])),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None, database=None)
@given(REGEX_STRATEGY)
def test_index_has_no_false_negatives(pattern):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "ab", "abc", "B", "é", " "], k=6)) for _ in range(200)
    ]
    query = regex_to_query(pattern)
    index = TrigramIndex(query.trigrams())
    index.load(pa.array(texts))
    matching_rows = {
        row for row, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_rows <= set(index.search(query))


def test_empty_table(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_private_key_span_covers_entire_key(spark):
    # This is a dummy key.
    header = "-----BEGIN RSA PRIVATE KEY-----"
    body = "\n" + "QUJD" * 16 + "\n" + "WFla" * 16
    pem = (
        f"{header}\nProc-Type: 4,ENCRYPTED\n{body}\nQQ==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        f"see {pem} and {pem}.": [pem, pem],
        f"{header}{body}\nwas cut off before {pem}": [header + body, pem],
        f"it starts with {header} as usual": [header],
    }
    rows = (
        find_secrets(create_documents_df(spark, enumerate_texts(list(cases))))
        .orderBy("doc_id")
        .collect()
    )
    matches = [
        [text[s.start : s.end] for s in row.spans] for text, row in zip(cases, rows)
    ]
    assert matches == list(cases.values())
