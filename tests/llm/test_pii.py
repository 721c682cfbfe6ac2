"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_documents_df,
    enumerate_texts,
    generate_text,
)
from txguard.llm import pii
from txguard.llm.learning import fit_label_model
from txguard.llm.pii_labelers import BASE_KINDS
from txguard.llm.spans import summary_columns


def extract_digits(value: str) -> list[int]:
    return [int(c) for c in value if c in "0123456789"]


def is_luhn_valid(value: str) -> bool:
    weighted = (d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value))))
    return sum(d // 10 + d % 10 for d in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 16 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(extract_digits(m)) <= 15),
}


def compute_reference_summary(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def test_base_spans_match_reference_rules(spark):
    rng = random.Random(3)
    parts = [
        "a",
        "@",
        ".",
        "b.c",
        "_",
        " ",
        "-",
        "+1",
        "255",
        "256",
        "1.2.",
        "007",
        "é",
        "🙂",
        "(5)",
    ]
    parts += ["4111111111111111", "4111 1111 1111 1111", "x@y.z", "+44 20 7946 0000"]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(1500)]
    rows = enumerate_texts([*texts, "a@b.c_d@e.f"]) + EDGE_CASE_ROWS[:-1]
    docs = create_documents_df(spark, rows)
    spans_df = pii.find_pii(docs, pii.fit_pii_model(docs))
    summary_df = spans_df.select("doc_id", *summary_columns("spans", BASE_KINDS)).drop(
        "spans"
    )
    assert normalize_rows(summary_df.collect()) == normalize_rows(
        (i, *compute_reference_summary(t)) for i, t in rows
    )


def test_classifier_redacts_pii_and_ignores_hard_negatives(spark):
    cases = {
        "Call me on (212) 555-0100 today": "Call me on [PHONE] today",
        "My SSN is 123-45-6789.": "My SSN is [SSN].",
        "Pay to IBAN DE89 3704 0044 0532 0130 00 now": "Pay to IBAN [IBAN] now",
        "write to jo [at] example [dot] org": "write to [EMAIL]",
        "Ask Dr. Maria Lopez about it": "Ask Dr. [NAME] about it",
        "They live at 12 Elm Street now": "They live at [ADDRESS] now",
        "🙂 jo@example.org, 10.0.0.1": "🙂 [EMAIL], [IP]",
        "serial 000-00-0000 shipped": "serial 000-00-0000 shipped",
        "order 1234567812345678 left": "order 1234567812345678 left",
        "Nothing to see.": "Nothing to see.",
    }
    docs = create_documents_df(spark, enumerate_texts(list(cases)))
    redacted = pii.redact_pii(docs, pii.fit_pii_model(docs)).orderBy("doc_id").collect()
    assert [row.text for row in redacted] == list(cases.values())


def generate_name(rng: random.Random) -> str:
    syllables = "an bor chi del en fa gus hel io jan ko lin mar nu os pe".split()
    return " ".join("".join(rng.choices(syllables, k=3)).capitalize() for _ in range(2))


def generate_pii_cases(seed: int, count: int) -> list[tuple[str, str | None]]:
    """Return (text, value) pairs with one candidate per text; value is None if it is not PII."""
    rng = random.Random(seed)
    templates = {
        "Please contact {name} about it.": "name",
        "Dear {name}, welcome.": "name",
        "It was written by {name} last year.": "name",
        "and then {name} said no.": "name",
        "We met Prof. {name} there.": "name",
        "We had lunch with {name} there.": "name",
        "Call {number} after six.": "number",
        "Reach us on {number} today.": "number",
        "They stayed in {name} for a week.": None,
        "They bought the {name} last year.": None,
        "Please contact {name} University first.": None,
        "It runs on {name} and more.": None,
        "Your order {number} has left.": None,
    }
    cases = []
    for template, pii_field in rng.choices(list(templates.items()), k=count):
        number = "0" + " ".join(
            str(rng.randrange(10**n, 10 ** (n + 1))) for n in (1, 3, 3)
        )
        values = {"name": generate_name(rng), "number": number}
        prefix = generate_text(rng.randrange(10**6), 20)
        cases.append((f"{prefix}. {template.format(**values)}", values.get(pii_field)))
    return cases


def test_detects_unlisted_names_and_national_numbers_in_held_out_texts(spark):
    model = pii.fit_pii_model(
        create_documents_df(
            spark, enumerate_texts([text for text, _ in generate_pii_cases(1, 1500)])
        )
    )
    texts, values = zip(*generate_pii_cases(2, 1000))
    rows = pii.find_pii(
        create_documents_df(spark, enumerate_texts(list(texts))), model
    ).collect()
    predicted = {
        (i, texts[i][span.start : span.end]) for i, spans in rows for span in spans
    }
    expected = {(i, value) for i, value in enumerate(values) if value}
    precision = len(predicted & expected) / len(predicted)
    recall = len(predicted & expected) / len(expected)
    # One of the eight PII templates has neither a context cue nor a previously seen name.
    assert precision > 0.98 and recall > 0.8


def test_learns_names_from_context_cues(spark):
    cue_templates = [
        "Contact {} now",
        "Dear {},",
        "so {} said",
        "Ask Dr. {} first",
        "Thanks, {}",
    ]
    corpus = [text for text, _ in generate_pii_cases(1, 300)]
    corpus += [
        template.format("Zorvan Telkic")
        for template in [*cue_templates, "I like {} a lot"]
    ]
    model = pii.fit_pii_model(create_documents_df(spark, enumerate_texts(corpus)))
    eval_df = create_documents_df(
        spark, enumerate_texts(["we saw Zorvan Telkic go", "we saw Quiet Harbour go"])
    )
    redacted = pii.redact_pii(eval_df, model).orderBy("doc_id").collect()
    assert [row.text for row in redacted] == [
        "we saw [NAME] go",
        "we saw Quiet Harbour go",
    ]


def test_model_is_independent_of_partitioning(spark):
    docs = create_documents_df(
        spark, enumerate_texts([text for text, _ in generate_pii_cases(1, 600)])
    )
    model_a, model_b = (
        pii.fit_pii_model(docs.repartition(n), max_examples=200) for n in (1, 7)
    )
    assert (
        model_a.reliabilities
        == model_b.reliabilities
        == pii.fit_pii_model(docs).reliabilities
    )
    assert np.array_equal(model_a.weights, model_b.weights)


def test_redacts_short_card_numbers_standalone_surnames_and_credentials(spark):
    key = "-----BEGIN PRIVATE KEY-----\n" + "QUJD" * 16 + "\n-----END PRIVATE KEY-----"
    cases = {
        "Amex card 378282246310005 expired": "Amex card [CARD] expired",
        "Ask Dr. Okonkwo about it": "Ask Dr. [NAME] about it",
        "Call me on 2024-05-17 instead": "Call me on 2024-05-17 instead",
        "db_password = 'made-up-for-a-test'": "db_password = '[CREDENTIAL]'",
        f"use AKIA{'X' * 16} and {key} here": "use [CREDENTIAL] and [CREDENTIAL] here",
        "commit 0123456789abcdef0123 is fine": "commit 0123456789abcdef0123 is fine",
    }
    docs = create_documents_df(spark, enumerate_texts(list(cases)))
    redacted = pii.redact_pii(docs, pii.fit_pii_model(docs)).orderBy("doc_id").collect()
    assert [row.text for row in redacted] == list(cases.values())


def test_label_model_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.65, 0.9])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.7
    estimated, _ = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert np.abs(estimated - true_reliabilities).max() < 0.02


def test_rows_without_pii_are_unchanged(spark):
    for rows in (EDGE_CASE_ROWS, []):
        docs = create_documents_df(spark, rows)
        redacted_df = pii.redact_pii(docs, pii.fit_pii_model(docs))
        assert normalize_rows(redacted_df.collect()) == normalize_rows(docs.collect())
