import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_documents_df,
    get_tokenizer_path,
)
from txguard.llm.packing import tokenize_and_split, pack_pieces
from txguard.llm.packing_plan import plan_runs

TOKENIZER_FILE = "byte_bpe_50k.json"


def assert_gapless(rows, capacity: int) -> int:
    """Assert that pieces are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 10) | st.integers(1, 10**10)),
    st.integers(1, 20),
)
def test_plan_assigns_each_piece_exactly_once(histogram, num_groups):
    assigned_counts = Counter()
    for run in plan_runs(histogram, 64, num_groups):
        assert run.count > 0 and 0 < sum(run.lengths) <= 64
        for length in run.lengths:
            assigned_counts[length] += run.count
    assert assigned_counts == histogram


def test_plan_outperforms_greedy_packing():
    """Best-fit decreasing pairs each 51 with a 27 and needs 11,000 sequences for this input."""
    runs = plan_runs({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100, groups=250)
    assert sum(run.count for run in runs) <= 9003


def compute_min_sequence_count(
    lengths: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    """Return the minimum sequence count by brute-force search over all piece assignments."""
    if not lengths:
        return len(free_space)
    length, *rest = lengths
    next_states = {(*free_space, capacity - length)} | {
        (*free_space[:i], space - length, *free_space[i + 1 :])
        for i, space in enumerate(free_space)
    }
    return min(
        compute_min_sequence_count(rest, capacity, state)
        for state in next_states
        if min(state) >= 0
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 64), max_size=8)
    | st.lists(st.integers(1, 64), max_size=200)
)
def test_plan_is_near_optimal_and_no_worse_than_best_fit(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(64)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    num_sequences = sum(run.count for run in plan_runs(Counter(lengths), 64))
    assert num_sequences <= len(free_space)
    assert (
        len(lengths) > 8 or num_sequences <= compute_min_sequence_count(lengths, 64) + 1
    )


def test_pieces_match_tokenizer_and_only_first_piece_is_partial(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    rows = EDGE_CASE_ROWS + [(20 + n, " a" * n) for n in (62, 63, 64, 127)]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stops = sorted(range(len(ids), 0, -64))
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append((doc_id, piece_index, start, stop - start, ids[start:stop]))
    pieces_df = tokenize_and_split(
        create_documents_df(spark, rows), get_tokenizer_path(TOKENIZER_FILE), 64
    )
    packed_rows = pack_pieces(pieces_df, 64).collect()
    actual = ((*row[:4], np.frombuffer(row.ids, "<u4").tolist()) for row in packed_rows)
    assert normalize_rows(actual) == normalize_rows(expected)
    assert_gapless(packed_rows, 64)


def test_padding_is_low_with_skewed_lengths_and_duplicate_rows(spark):
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(5.8, 0.8)) % 1024 + 1 for _ in range(4000)]
    lengths += [300] * 2000
    rows = [(i % 5000, length, "x", "y") for i, length in enumerate(lengths)]
    rows += [(1, 7, "x", "y")] * 3
    packed_rows = pack_pieces(
        spark.createDataFrame(
            rows, "doc_id long, length long, rank string, offset string"
        )
    ).collect()
    assert normalize_rows(row[:3] for row in packed_rows) == normalize_rows(
        row[:3] for row in rows
    )
    assert assert_gapless(packed_rows, 1024) <= 1.01 * sum(lengths) / 1024


@pytest.mark.parametrize("halves", [0, 10])
def test_duplicate_full_length_pieces_get_separate_sequences(spark, halves):
    rows = [(1, 64, "x")] * 30 + [(2, 32, "x")] * halves
    pieces_df = spark.createDataFrame(rows, "doc_id long, length long, serial string")
    packed_rows = pack_pieces(pieces_df, 64).collect()
    assert normalize_rows(row[:3] for row in packed_rows) == normalize_rows(rows)
    assert assert_gapless(packed_rows, 64) == 30 + halves // 2


def test_accepts_empty_table_and_rejects_invalid_input(spark):
    empty_pieces_df = tokenize_and_split(
        create_documents_df(spark, []), get_tokenizer_path(TOKENIZER_FILE)
    )
    assert pack_pieces(empty_pieces_df).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.sql("VALUES (0), (1), (1025), (NULL) AS (length)"))
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            create_documents_df(spark, []), get_tokenizer_path("word_bpe_49k.json")
        )
