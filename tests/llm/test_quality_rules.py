"""Tests for word statistics against a SQL reference and for compression-ratio quality filtering."""

import base64
import random

import pytest

from blotter.llm import queries, queries_sql
from blotter.llm.quality_rules import QualityRules, assess_quality, drop_low_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_sql,
    read_rows,
    write_documents,
)
from tests.support import to_multiset, get_final_plan

# Synthetic low-quality text: Base85-encoded random bytes, and a pattern numbered to avoid exact repeats.
NOISE = " ".join(
    base64.b85encode(random.Random(n).randbytes(24)).decode() for n in range(130)
)
PADDING = " ".join(f"{'-' * 60} {'=' * 60} {n}" for n in range(33))


@pytest.mark.parametrize("odd", [False, True])
def test_word_statistics_match_sql(spark, data_dir, tmp_path, odd):
    input_dir = write_documents(tmp_path, EDGE_CASE_ROWS) if odd else data_dir
    expected = run_sql(input_dir, queries_sql.WORD_STATISTICS_SQL)
    actual_df = queries.compression_bands(spark, input_dir)
    assert to_multiset(actual_df.select(expected.column_names)) == to_multiset(expected)


def test_statistics_match_hand_computed_example(spark):
    text = "a b c d e\né#\n\n \na b c d e\né# \né#"
    (row,) = assess_quality(documents(spark, [(1, text)])).collect()
    assert row[:7] == (1, 13, 16, 3, 2, 12, True)


def test_each_rule_reports_its_rejection_reason(spark):
    texts_by_reason = {
        None: generate_text(1, 2000),
        "too_few_words": generate_text(2, 9),
        "repeated_words": f"{generate_text(3, 20)} {generate_text(4, 50)} {generate_text(3, 20)}",
        "repetitive": PADDING,
        "incompressible": NOISE,
        "odd_chunks": f"{PADDING} {NOISE}",
    }
    rows = sorted(
        assess_quality(documents(spark, enumerate(texts_by_reason.values()))).collect()
    )
    assert [(row.reason, row.kept) for row in rows] == [
        (reason, reason is None) for reason in texts_by_reason
    ]


def test_documents_exactly_at_thresholds_pass(spark):
    text_at_repeat_limit = (
        f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}"
    )
    rows = assess_quality(
        documents(spark, [(1, generate_text(3, 10)), (2, text_at_repeat_limit)])
    ).collect()
    assert [row.kept for row in rows] == [True, True]


def test_compression_ratio_bounds_depend_on_text_length():
    lower_bounds, upper_bounds = QualityRules().limits([100, 10_000])
    assert lower_bounds[0] < 0.9 < upper_bounds[0]
    assert upper_bounds[1] < 0.9


def test_compression_bands_keep_high_quality_documents(spark, data_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(data_dir, "labels") if row["quality"]
    }
    quality_df = queries.compression_bands(spark, data_dir)
    assert all(
        row.kept or row.base_failed
        for row in quality_df.collect()
        if row.doc_id in high_quality_ids
    )
    assert "Exchange" not in get_final_plan(quality_df)


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    expected_df = docs_df.filter(
        "doc_id IN (5, 6, 9) OR lang = 'fr' OR text LIKE '%cödé%'"
    )
    assert to_multiset(drop_low_quality(docs_df)) == to_multiset(expected_df)


def test_text_column_resolves_case_insensitively_and_keeps_its_name(spark):
    docs_df = documents(
        spark, [(1, generate_text(1)), (2, "too short")]
    ).withColumnRenamed("text", "Text")
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df) == to_multiset(docs_df.filter("doc_id = 1"))


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
    assert drop_low_quality(documents(spark, [])).isEmpty()
