"""Tests for variable-length sequence packing and token counting."""

import base64
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from flowloom.llm.packing import DEFAULT_COSTS, best_fit, pack_documents, pack_tokens
from flowloom.llm.tokens import load_encoding, token_count, token_ids
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, table

# Sequence length 10 has the lowest cost per token and length 4 the highest.
COSTS = {4: 6, 10: 10, 16: 20}


def test_best_fit_matches_worked_example():
    sequences, positions, capacities, filled = map(
        list, best_fit([11, 7, 7, 4, 3, 3, 3, 1], COSTS)
    )
    assert sequences == [0, 1, 2, 0, 2, 1, 3, 0]
    assert positions == [0, 0, 0, 11, 7, 7, 0, 15]
    assert (capacities, filled) == ([16, 10, 10, 4], [16, 10, 10, 3])


def test_best_fit_matches_linear_scan():
    rng = random.Random(2)
    lengths = sorted((rng.randint(1, 16) for _ in range(300)), reverse=True)
    gaps = []
    for length, sequence in zip(lengths, best_fit(lengths, COSTS)[0]):
        candidate_gaps = [gap for gap in gaps if gap >= length]
        if not candidate_gaps:
            gaps.append(10 if length <= 10 else 16)
        assert gaps[sequence] == min(candidate_gaps or gaps[-1:])
        gaps[sequence] -= length


def test_packs_every_token_exactly_once_with_low_padding(spark):
    rng = random.Random(3)
    rows = [(n, int(rng.lognormvariate(6, 1.2)) + 1) for n in range(1500)]
    rows += [
        (2000, 8192),
        (2001, 8193),
        (2002, 10**6),
        (None, 40),
        (2003, 0),
        (2004, None),
    ]
    rows += [(2005, 300)] * 700
    docs = table(spark, "doc_id long, length long", rows).withColumn(
        "start", lit("mine")
    )
    placements = pack_documents(docs, col("length"), pieces_per_shard=800).collect()

    expected = Counter()
    for doc_id, size in rows:
        expected.update(
            (doc_id, offset, min(8192, (size or 0) - offset))
            for offset in range(0, size or 1, 8192)
        )
    assert (
        Counter((row.doc_id, row.start, row.length) for row in placements) == expected
    )
    sequences = defaultdict(list)
    for row in sorted(placements, key=lambda row: row.position or 0):
        sequences[row.sequence_id].append(row)
    assert {row.doc_id for row in sequences.pop(None)} == {2003, 2004}
    for pieces in sequences.values():
        ends = [piece.position + piece.length for piece in pieces]
        assert [piece.position for piece in pieces] == [0, *ends[:-1]]
        min_capacity = min(length for length in DEFAULT_COSTS if length >= ends[-1])
        assert {(piece.filled, piece.capacity) for piece in pieces} == {
            (ends[-1], min_capacity)
        }
    total_capacity = sum(pieces[0].capacity for pieces in sequences.values())
    assert sum(row.length for row in placements) > 0.99 * total_capacity


def test_packed_tokens_match_layout_and_round_trip(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(n, n) for n in range(60)),
                random_text(60, 5000),
            ]
        )
    )
    docs = make_documents(spark, texts, (3, texts[3]), (None, "no id")).withColumn(
        "tokens", lit(0)
    )
    options = {"costs": {64: 70, 256: 256}, "pieces_per_shard": 90}
    sequences = pack_tokens(docs, token_ids(col("text")), -1, **options).collect()

    layout = Counter()
    pieces_by_doc = defaultdict(dict)
    for row in sequences:
        assert row.tokens[row.filled :] == [-1] * (row.capacity - row.filled)
        for position, doc_id, start, length in row.pieces:
            layout[doc_id, start, length, row.sequence_id, position] += 1
            pieces_by_doc[doc_id][start] = row.tokens[position : position + length]
    plan_df = pack_documents(docs, token_count(col("text")), **options).where(
        "length > 0"
    )
    columns = ("doc_id", "start", "length", "sequence_id", "position")
    assert layout == Counter(collect_sorted_rows(plan_df, *columns))
    decode = load_encoding().decode
    decoded = {
        doc_id: decode([t for offset in sorted(pieces) for t in pieces[offset]])
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert decoded == {doc_id: text for doc_id, text in texts.items() if text} | {
        None: "no id"
    }


def test_empty_input_and_invalid_sequence_lengths(spark):
    assert pack_tokens(make_documents(spark, {}), array(lit(1)), 0).collect() == []
    assert pack_documents(make_documents(spark, {}), F.length("text")).collect() == []
    with pytest.raises(ValueError):
        pack_documents(make_documents(spark, {}), F.length("text"), {0: 1})


def test_token_count_uses_custom_vocabulary(spark, tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [b"ab"]
    vocab_path = tmp_path / "small.tiktoken"
    vocab_path.write_text(
        "".join(f"{base64.b64encode(t).decode()} {n}\n" for n, t in enumerate(tokens))
    )
    long_runs = " " * 1_500_000 + "ab" * 700_000
    docs = make_documents(
        spark, {1: None, 2: "abé ab", 3: "<|endoftext|>", 4: long_runs}
    )
    counts_df = docs.select("doc_id", token_count(col("text"), str(vocab_path)))
    assert collect_sorted_rows(counts_df) == [(1, 0), (2, 5), (3, 13), (4, 2_200_000)]
