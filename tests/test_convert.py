"""Tests for converting arbitrary CSV files to Parquet with schema inference."""

import io
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq

from blotter.plans.convert import convert_to_parquet, list_converted_columns
from blotter.queries.deliveries import convert_csv_inferred
from tests.plain_ingest import parse_csv
from tests.support import (
    to_multiset,
    list_data_files,
    file_rows,
    create_raw_df,
    read_rows,
)

# Column name -> (two raw CSV fields, expected data type, expected stored values).
COLUMNS = {
    "nothing": (["", "NA"], "void", [None, None]),
    "whole": (["007", "-9223372036854775808"], "bigint", [7, -(2**63)]),
    "bits": (["1", "0"], "bigint", [1, 0]),
    "flags": (["1", "FALSE"], "boolean", [True, False]),
    "huge": (["9223372036854775808", "null"], "double", [2.0**63, None]),
    "real": (["+1", ".5e1"], "double", [1.0, 5.0]),
    "days": (["2024-02-29", ""], "date", [date(2024, 2, 29), None]),
    "no such day": (["2023-02-29", ""], "string", ["2023-02-29", ""]),
    "moments": (
        ["2023-01-02", "2023-01-02 03:04:05.25"],
        "timestamp",
        [datetime(2023, 1, 2, tzinfo=UTC), datetime(2023, 1, 2, 3, 4, 5, 250_000, UTC)],
    ),
    "zoned": (
        ["2023-01-02T03Z", "2023-01-02T03:04+0130"],
        "timestamp",
        [datetime(2023, 1, 2, 3, tzinfo=UTC), datetime(2023, 1, 2, 1, 34, tzinfo=UTC)],
    ),
    "markers": (["None", "NaN"], "string", ["None", "NaN"]),
    "": (["yes", " 1"], "string", ["yes", " 1"]),
}


def test_values_are_stored_with_inferred_types(spark, tmp_path, output, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    csv_rows = [COLUMNS, *zip(*(fields for fields, _, _ in COLUMNS.values()))]
    files = file_rows({"../any.csv": "\n".join(map(",".join, csv_rows))})
    manifest_df = convert_to_parquet(
        create_raw_df(spark, tmp_path, "files", files), output
    )
    actual = pq.read_table(f"{output}/{manifest_df.first().parquet_file}")
    assert actual.to_pydict() == {
        name: values for name, (_, _, values) in COLUMNS.items()
    }
    assert to_multiset(list_converted_columns(manifest_df)) == to_multiset(
        ("../any.csv", position, name, data_type, 2, values.count(None))
        for position, (name, (_, data_type, values)) in enumerate(COLUMNS.items(), 1)
    )


def test_malformed_files_are_reported_and_skipped(spark, tmp_path, output):
    tree = {
        "a.CSV": "x\n1",
        "b.csv": 'x\n"1',
        "c.csv": "x\n1,2",
        "d.csv": "x,y\n1",
        "e.csv": "x,x",
    }
    manifest_df = convert_to_parquet(
        create_raw_df(spark, tmp_path, "files", file_rows(tree)), output
    )
    problems = [row.problem for row in manifest_df.orderBy("file_path").collect()]
    assert problems == ["not_csv", "unreadable", "ragged", "ragged", None]
    assert to_multiset(list_converted_columns(manifest_df)) == to_multiset(
        ("e.csv", n, "x", "void", 0, 0) for n in (1, 2)
    )


def test_schema_inference_and_validation_span_all_chunks_of_large_file(
    spark, tmp_path, output
):
    csv_text = "a,b,c\n" + "".join(f"{i},,{'x' * 90}\n" for i in range(50_000))
    files = file_rows(
        {"sound.csv": csv_text + "0.5,true,x", "ragged.csv": csv_text + "1"}
    )
    manifest_df = convert_to_parquet(
        create_raw_df(spark, tmp_path, "files", files), output
    )
    assert to_multiset(
        list_converted_columns(manifest_df).drop("column_number")
    ) == to_multiset(
        [
            ("sound.csv", "a", "double", 50_001, 0),
            ("sound.csv", "b", "boolean", 50_001, 50_000),
            ("sound.csv", "c", "string", 50_001, 0),
        ]
    )
    assert len(list_data_files(f"{output}/files-1")) == 3
    assert pq.read_table(f"{output}/files-1")["a"].to_pylist() == [*range(50_000), 0.5]


def test_rerun_excludes_output_of_previous_conversion(spark, tmp_path, output):
    large_csv = "a,b\n" + 50_000 * f"1,{'x' * 90}\n"
    for tree in (
        {"d/f.csv": large_csv, "gone.csv": "a\n1"},
        {"d/f.csv": "a\n2\n3", "d_f.csv": "a\n4"},
    ):
        manifest_df = convert_to_parquet(
            create_raw_df(spark, tmp_path, "files", file_rows(tree)), output
        )
    output_dirs = set(Path(output, "files-2").iterdir())
    assert output_dirs == {
        Path(output, row.parquet_file).parent for row in manifest_df.collect()
    }
    assert [path.name.split(".")[0] for path in output_dirs] == ["d_f", "d_f"]
    assert sorted(pq.read_table(path)["a"].to_pylist() for path in output_dirs) == [
        [2, 3],
        [4],
    ]


def test_inferred_schemas_match_pyarrow(spark, data_dir):
    spark_types = {
        pa.null(): "void",
        pa.int64(): "bigint",
        pa.bool_(): "boolean",
        pa.date32(): "date",
    }
    options = pyarrow.csv.ParseOptions(newlines_in_values=True)
    expected = []
    for file in read_rows(data_dir, "files"):
        path, records = file["file_path"], parse_csv(file["file_bytes"])
        if path.endswith(".csv") and records and len(set(map(len, records))) == 1:
            table = pyarrow.csv.read_csv(
                io.BytesIO(file["file_bytes"] + b"\n"), None, options
            )
            expected += (
                (
                    path,
                    position,
                    name,
                    spark_types.get(c.type, str(c.type)),
                    len(c),
                    c.null_count,
                )
                for position, (name, c) in enumerate(
                    zip(table.column_names, table.columns), 1
                )
            )
    assert to_multiset(convert_csv_inferred(spark, data_dir)) == to_multiset(expected)
