"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

import os
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# These match the operators' intermediate and output columns, to test for name collisions.
CONFLICTING_COLUMNS = (
    "row result kept trusted spans size key shard slot length piece ids node digest row_key n list "
    "class_id paragraph family n_words a.b"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_COMMON_WORDS = "the of and to in is that for".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random pseudo-words. Each seed produces a different text."""
    rng = random.Random(seed)
    parts, at_sentence_boundary = [], True
    for _ in range(num_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else pseudo_word
        word = word.capitalize() if at_sentence_boundary else word
        at_sentence_boundary = rng.random() < 0.1
        parts.append(word + "." * at_sentence_boundary)
    return " ".join(parts)


def edited(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# Null and duplicate ids, duplicate rows, ties, and null, empty, whitespace-only,
# special-character and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\v\f "),
    (4, "one"),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (5, generate_text(6)),
    (6, generate_text(5)),
    (None, generate_text(7)),
    (None, None),
    (-7, "naïve café 中文 🙂 x y \x00 it's <|endoftext|>\n\nsame\nsame\n \n \n"),
    (8, generate_text(8, 60_000)),
    (9, "a" * 30_000 + "@ " + "7" * 30_000),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition documents DataFrame with metadata and conflicting columns."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def enumerate_texts(texts: list[str | None]) -> list[tuple[int, str | None]]:
    return list(enumerate(texts))


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def normalize_rows(rows) -> list[str]:
    """Return sorted row reprs for null-safe, order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)
