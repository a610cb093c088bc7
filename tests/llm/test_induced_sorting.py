"""Tests for external suffix sorting, checked against an in-memory sort."""

import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowloom.llm.repeats.induced_sorting import sorted_suffixes
from flowloom.llm.repeats.spool import Spool, Tape


def assert_sorted(
    symbols: list[int],
    max_lcp: int,
    spill_dir,
    memory_bytes: int,
    alphabet_size: int = 41,
) -> None:
    with Spool(spill_dir.as_uri(), memory_bytes) as spool:
        text = Tape(spool)
        text.append(np.array([*symbols, 0], np.int16))
        actual = [
            pair
            for block in sorted_suffixes(text, alphabet_size, max_lcp)
            for pair in zip(*block)
        ]
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:], reverse=True)
    suffixes = [[], *(symbols[start:] for start in order)]
    lcp = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert actual == list(zip(order, lcp))
    assert not any(spill_dir.iterdir())


def fibonacci_word(min_length: int) -> list[int]:
    previous, word = [1], [1, 2]
    while len(word) < min_length:
        previous, word = word, word + previous
    return word


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    pieces=st.lists(
        st.tuples(st.lists(st.integers(1, 4), max_size=12), st.integers(1, 4)),
        max_size=5,
    ),
    cap=st.integers(1, 30),
    memory_bytes=st.sampled_from([2**10, 2**14, 2**22]),
)
def test_sorts_arbitrary_text_under_any_memory_budget(
    tmp_path_factory, pieces, cap, memory_bytes
):
    symbols = [symbol for piece, repeats in pieces for symbol in piece * repeats]
    assert_sorted(symbols, cap, tmp_path_factory.mktemp("spool"), memory_bytes)


@pytest.mark.parametrize(
    "symbols",
    [fibonacci_word(600), [3] * 150, [*range(1, 41), *range(40, 0, -1)] * 4],
    ids=["deep recursion", "one run", "slopes longer than a tuple carries"],
)
def test_sorts_pathological_inputs(tmp_path, symbols):
    assert_sorted(symbols, 100, tmp_path, 2**14)


@pytest.mark.parametrize("alphabet", [256, 257, 258, 1000])
def test_alphabet_sizes_around_one_byte_limit(tmp_path, alphabet):
    shuffled = (
        np.random.default_rng(alphabet).permutation(np.arange(1, alphabet)).tolist()
    )
    symbols = [
        *shuffled,
        *sorted(shuffled),
        *shuffled[:150],
        *sorted(shuffled, reverse=True),
        *shuffled,
    ]
    assert_sorted(symbols, 100, tmp_path, 2**16, alphabet)


def test_reduced_alphabet_exceeding_two_byte_limit(tmp_path):
    base = np.random.default_rng(2).integers(1, 60, 250_000).astype(np.int16)
    symbols = np.concatenate([base, base[:30_000], np.zeros(1, np.int16)])
    with Spool(tmp_path.as_uri(), 2**24) as spool:
        text = Tape(spool)
        text.append(symbols)
        positions, lcp = map(np.concatenate, zip(*sorted_suffixes(text, 60, 20)))
    assert np.array_equal(np.sort(positions), np.arange(len(symbols) - 1))

    # Suffixes are sorted if and only if their (first symbol, rank of remaining suffix) keys are.
    ranks = np.zeros(len(symbols), np.int64)
    ranks[positions] = np.arange(len(positions), 0, -1)
    keys = symbols[positions].astype(np.int64) * len(symbols) + ranks[positions + 1]
    assert (np.diff(keys) < 0).all()
    prefixes = symbols.take(positions[:, None] + np.arange(20), mode="clip")
    expected_lcp = np.logical_and.accumulate(prefixes[1:] == prefixes[:-1], axis=1).sum(
        axis=1
    )
    assert np.array_equal(lcp[1:], expected_lcp)


@pytest.mark.parametrize("step", [1, -1])
def test_tape_preserves_order_of_small_appends_across_spills(tmp_path, step):
    rows = np.arange(12_000, dtype=np.int32).reshape(-1, 4)
    with Spool(tmp_path.as_uri(), 2**14) as spool:
        tape = Tape(spool)
        for chunk in np.array_split(rows, 700):
            tape.append(chunk)
        assert spool.spilled_bytes and np.array_equal(np.concatenate(list(tape)), rows)
        assert np.array_equal(tape.take(np.arange(5, len(rows), 97)), rows[5::97])
        assert np.array_equal(np.concatenate(list(tape.drain(step))), rows[::step])
        assert not len(tape)


def test_peak_memory_stays_well_below_spilled_bytes(tmp_path):
    symbols = np.tile(
        np.random.default_rng(1).integers(1, 5, 100_000).astype(np.int16), 2
    )
    tracemalloc.start()
    with Spool(tmp_path.as_uri(), 2**20) as spool:
        text = Tape(spool)
        text.append(np.append(symbols, np.int16(0)))
        long_matches = sum((lcp == 50).sum() for _, lcp in sorted_suffixes(text, 5, 50))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert long_matches == 100_000 - 49
    assert spool.spilled_bytes > 5 * peak_bytes
