"""Labelled text spans, represented as half-open ranges of code point offsets."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, base: boolean>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A labelled span. ``base`` marks a fixed-rule match, reported regardless of model output."""

    kind: str
    start: int
    end: int
    base: bool


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged under the first's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def summary_columns(spans_col: str, base_kinds: Iterable[str]) -> list[Column]:
    """Return counts per base kind, a digest of base spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter(spans_col, lambda s: s["base"])
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return [
        *map(count_kind, base_kinds),
        digest,
        format_spans(spans_col).alias("spans"),
    ]
