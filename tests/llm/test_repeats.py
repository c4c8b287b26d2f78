"""Tests for suffix sorting and passage removal against brute force, including spills and sharding."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import queries, spill
from blotter.llm.repeats import RepeatSearchConfig, cut_repeats, remove_repeats
from blotter.llm.spill import MemoryBudget
from blotter.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    read_rows,
)
from tests.support import to_multiset


def brute_force_remove_repeats(texts, min_bytes):
    """Yield each text's removed spans and remaining bytes by counting all sliding windows."""
    encoded_texts = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [hash(raw[i : i + min_bytes]) for i in range(len(raw) - min_bytes + 1)]
        for raw in encoded_texts
    ]
    counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    for raw, hashes in zip(encoded_texts, hashes_per_text):
        is_repeated = np.zeros(len(raw), bool)
        for start in (
            i for i, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            is_repeated[start : start + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            raw, np.uint8
        )[~is_repeated].tobytes()


def assert_matches_brute_force(spark, rows, config):
    expected = brute_force_remove_repeats([row[1] for row in rows], config.min_bytes)
    actual = cut_repeats(documents(spark, rows), config).collect()
    assert to_multiset(
        (r.doc_id, list(map(tuple, r.spans)), r.kept) for r in actual
    ) == to_multiset((row[0], *result) for row, result in zip(rows, expected))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(1, 4), max_size=30),
    st.integers(1, 5),
    st.sampled_from([2, 9, 1000]),
    st.sampled_from([256, 8192, 1 << 24]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    pattern, repetitions, max_prefix, memory_bytes
):
    text = [*pattern * repetitions, *pattern[::2], 0]
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected_order, expected_order[1:])
    ]
    suffixes, lcp = sort_suffixes(
        np.array(text), 5, max_prefix, MemoryBudget(memory_bytes)
    )
    assert suffixes.tolist() == expected_order
    assert lcp.tolist() == [0, *(min(length, max_prefix) for length in expected_lcp)]


def test_suffix_sort_spills_and_keeps_peak_memory_below_output_size(monkeypatch):
    spill_calls = []
    original_spill_file = spill.spill_file
    monkeypatch.setattr(
        spill, "spill_file", lambda: spill_calls.append(1) or original_spill_file()
    )
    raw = (generate_text(1, 20_000) * 2).encode() + b"\0"
    text = np.frombuffer(raw, np.uint8).astype(np.int16)
    tracemalloc.start()
    suffixes, lcp = sort_suffixes(text, 256, 40, MemoryBudget(512 << 10))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert spill_calls and peak_bytes < suffixes.nbytes + lcp.nbytes
    prefixes = [raw[start : start + 40] for start in suffixes.tolist()]
    assert prefixes == sorted(prefixes) and len(set(suffixes.tolist())) == len(raw)
    assert (lcp[1:] == 40).tolist() == [a == b for a, b in zip(prefixes, prefixes[1:])]


def test_edge_cases_and_threshold_length_passages_match_brute_force(spark):
    at_threshold = generate_text("at")[:400]
    below_threshold = generate_text("below")[:399]
    split_passage = generate_text("halves")[:400]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        "x" * 400,
        "y" * 401,
    ]
    texts += [
        split_passage[:200],
        split_passage[200:],
        split_passage,
        f"{generate_text(1)}|{generate_text(2)}|{generate_text(1)}",
    ]
    texts += [
        generate_text(3, 400),
        replace_words(generate_text(3, 400), 100, 130, 300),
        "é" * 400_000 + generate_text(4),
    ]
    assert_matches_brute_force(
        spark, EDGE_CASE_ROWS + list(enumerate(texts, 20)), RepeatSearchConfig()
    )


def test_matches_brute_force_with_skewed_anchors_small_shards_and_salted_joins(
    spark, salted, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = random.Random(0)
    passage = generate_text("common", 16)
    texts = [
        f"{generate_text(n, 15)} {passage[n % 20 :]} {generate_text(-n, 15)}"
        for n in range(1, 40)
    ]
    texts += ["".join(rng.choices(["ab" * 30, "a", "abc"], k=9)) for _ in range(10)]
    config = RepeatSearchConfig(70, crowded_anchor_bytes=500, shard_bytes=2000)
    assert_matches_brute_force(spark, list(enumerate(texts)), config)


def test_stored_documents_match_brute_force(spark, data_dir):
    rows = read_rows(data_dir, "documents")
    expected = [
        (
            row["doc_id"],
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for row, (spans, remaining) in zip(
            rows, brute_force_remove_repeats([row["text"] for row in rows], 400)
        )
        for size in [len(row["text"].encode())]
    ]
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == to_multiset(
        expected
    )


def test_removal_drops_partial_characters_and_preserves_other_columns(spark):
    # The characters around the passage share a UTF-8 byte, so the repeated span splits them.
    passage = generate_text("shared")
    rows = [
        (1, f"aé{passage}éb"),
        (2, f"cĩ{passage}èd"),
        (3, None),
        (4, "é"),
        (5, passage),
    ]
    expected = [(1, "ab"), (2, "cd"), (3, None), (4, "é"), (5, "")]
    assert to_multiset(remove_repeats(documents(spark, rows))) == to_multiset(
        documents(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert cut_repeats(documents(spark, [])).isEmpty()


def test_rejects_too_small_min_bytes():
    with pytest.raises(ValueError):
        RepeatSearchConfig(min_bytes=7)
