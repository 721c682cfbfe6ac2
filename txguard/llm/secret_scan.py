"""Secret scanning with regex rules, using a trigram index to prefilter the texts for each rule.

The index is partitioned by document, as in a search engine: each task indexes a block of its own
texts, intersects the posting lists for each rule and verifies the candidates. No shuffle is needed.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from txguard.llm.corpus import make_text_udf
from txguard.llm.spans import ARROW_SPANS_TYPE, SPANS_SCHEMA, Span
from txguard.llm.trigram_index import TrigramIndex, regex_to_query


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports leftmost, non-overlapping matches of ``pattern`` under ``re.ASCII``.

    A match whose group 1 has fewer than ``min_value_chars`` characters is dropped.
    """

    kind: str
    pattern: str
    min_value_chars: int = 0
    base: bool = False


# Generic patterns first, then vendor-documented token formats.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_value_chars=12,
        base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", base=True),
    SecretRule("hex", r"[0-9a-f]{16,}", base=True),
    # Match through the END line or, if the key is truncated, through its last base64 line.
    SecretRule(
        "private_key",
        r"-----BEGIN (?:[A-Z]+ ){0,2}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]++-----|(?:\s++[A-Za-z0-9+/=]{16,})*)",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
BASE_KINDS = tuple(rule.kind for rule in RULES if rule.base)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and the matched ``spans``, sorted by start offset and then by rule order.

    Null or empty texts have no spans. Spans from different rules may overlap. A rule with no
    required trigrams, such as a run of hex digits, is checked against every text.
    """
    plans = [
        (rule, regex_to_query(rule.pattern), re.compile(rule.pattern, re.ASCII))
        for rule in rules
    ]
    trigrams = set().union(*(query.trigrams() for _, query, _ in plans))

    def make_scanner():
        index = TrigramIndex(trigrams)

        def scan(texts: pa.Array) -> pa.Array:
            index.load(texts)
            strings = texts.to_pylist()
            spans = [[] for _ in strings]
            for rule, query, pattern in plans:
                for row in index.search(query):
                    spans[row] += (
                        Span(rule.kind, *match.span(), rule.base)
                        for match in pattern.finditer(strings[row])
                        if not rule.min_value_chars
                        or len(match[1]) >= rule.min_value_chars
                    )
            return pa.array(
                [sorted(row, key=lambda s: s.start) for row in spans], ARROW_SPANS_TYPE
            )

        return scan

    return docs.select(
        "doc_id", make_text_udf(SPANS_SCHEMA, make_scanner)("text").alias("spans")
    )
