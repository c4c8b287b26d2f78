"""Tests for exact license name matching and fuzzy license notice matching."""

import pytest

from blotter.llm import queries, queries_sql
from blotter.llm.license_templates import NOTICES, Template
from blotter.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_sql,
    write_documents,
)
from tests.support import to_multiset, get_final_plan

MENTIONS = [
    (
        20,
        "MIT License mit-LICENSE, the GNU Lesser General\nPublic_License; apache license",
    ),
    (
        20,
        "MIT License mit-LICENSE, the GNU Lesser General\nPublic_License; apache license",
    ),
    (
        21,
        "submit license, mit licensed, MİT license, mit license, general license, mit",
    ),
    (None, "mit license " * 500),
    (22, f"{generate_text(1, 20_000)} Apache License"),
]
WORDS = [f"w{i}" for i in range(40)]


def scan_spans(spark, texts, **options):
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), **options)
    return [[tuple(span) for span in row.spans] for row in sorted(scanned_df.collect())]


@pytest.mark.parametrize("odd", [False, True])
def test_common_license_names_match_sql(spark, data_dir, tmp_path, odd):
    input_dir = (
        write_documents(tmp_path, EDGE_CASE_ROWS + MENTIONS) if odd else data_dir
    )
    expected = run_sql(input_dir, queries_sql.COMMON_LICENSE_NAMES_SQL)
    actual = queries.license_mentions(spark, input_dir).toArrow()
    assert to_multiset(actual.select(expected.column_names)) == to_multiset(expected)
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert row["score"] == (1.0 if row["labels"] else 0.0)


def test_matches_on_nearby_diagonals_are_merged_and_verified(spark):
    texts = [
        ["x", *WORDS],
        [*WORDS[:10], "x", "y", *WORDS[10:25], *WORDS[28:]],
        [*WORDS, *WORDS],
        [*WORDS[:20], *["x"] * 7, *WORDS[20:]],
        [word for start in range(35, -1, -5) for word in WORDS[start : start + 5]],
        WORDS[:27],
    ]
    template = Template("t", "own", " ".join(WORDS))
    assert scan_spans(spark, map(" ".join, texts), templates=[template]) == [
        [(1, 40, "t", "own", 1.0)],
        [(0, 38, "t", "own", 37 / 40)],
        [(0, 39, "t", "own", 1.0), (40, 79, "t", "own", 1.0)],
        [],
        [],
        [],
    ]


def test_detects_every_notice_with_inserted_word(spark):
    texts = [
        f"{generate_text(1)} {notice.text.replace(' this ', ' this very ', 1)}"
        for notice in NOTICES
    ]
    for notice, spans in zip(NOTICES, scan_spans(spark, texts)):
        assert [span[2] for span in spans if span[2].endswith("notice")] == [
            notice.name
        ]


def test_plan_has_single_scan_and_no_python_udfs(spark, data_dir):
    plan = get_final_plan(queries.license_mentions(spark, data_dir))
    assert plan.count("FileScan parquet") == 1
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "Arrow", "RDD", "Cartesian")
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="each with a word"):
        scan_licenses(documents(spark, []), [Template("t", "own", "...")])
