"""Tests that mirroring converts each CSV to same-named Parquet and lists every file in the manifest."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.plans.mirror import mirror_folder, find_stale_files
from tests.support import as_bytes, to_multiset, write_tree

LONGEST_NAME = f"a/{'n' * 251}.csv"

# Maps each path to (content, expected status). The malformed files are synthetic test data.
FILES = {
    "_drop/.x.csv": ("n,word\n1,NA\n1,NA\n,b\n", "converted"),
    "a/b %20:[É]*.csv.csv": ("n\n", "converted"),
    "a/empty.csv": ("", "unreadable"),
    "a/broken.csv": (b"n\n\xff", "unreadable"),
    "a/ragged.csv": ("n,m\n1\n", "ragged"),
    "a/upper.CSV": ("n\n1\n", "not_csv"),
    "b/x.csv": ("n\n1\n", "not_leaf"),
    "b/sub/empty.txt": ("", "not_csv"),
    LONGEST_NAME: ("n\n1\n", "unstorable"),
    "_mirror/manifest/x.csv": ("n\n1\n", "unstorable"),
}
EXPECTED_OUTPUTS = {
    "_drop/.x.csv": ("_drop/.x.parquet", 3),
    "a/b %20:[É]*.csv.csv": ("a/b %20:[É]*.csv.parquet", 0),
}


def read_output_file(output, path):
    return pq.ParquetFile(Path(output, path)).read().to_pydict()


def test_manifest_lists_every_source_file(spark, tmp_path, output):
    source_dir = write_tree(
        tmp_path / "in", {path: content for path, (content, _) in FILES.items()}
    )
    assert to_multiset(mirror_folder(spark, source_dir, output)) == to_multiset(
        (
            path,
            len(as_bytes(content)),
            status,
            *EXPECTED_OUTPUTS.get(path, (None, None)),
        )
        for path, (content, status) in FILES.items()
    )
    assert read_output_file(output, "_drop/.x.parquet") == {
        "n": [1, 1, None],
        "word": ["NA", "NA", "b"],
    }
    assert {path.name for path in Path(output).iterdir()} == {"_drop", "_mirror", "a"}
    assert find_stale_files(spark, output).isEmpty()


def test_rerun_overwrites_files_and_detects_stale_outputs(spark, tmp_path, output):
    long_csv = "\n".join(["n", *map(str, range(999)), "0.5"])
    short_csv = "n\n7\n"
    first_tree = {
        "a/x.csv": long_csv,
        "a/gone.csv": short_csv,
        "a/spoilt.csv": short_csv,
        "b/y.csv": short_csv,
    }
    mirror_folder(
        spark, write_tree(tmp_path / "first", first_tree), output, chunk_bytes=100
    )
    assert read_output_file(output, "a/x.parquet") == {"n": [*range(999), 0.5]}

    second_tree = {
        "a/x.csv": short_csv,
        "a/spoilt.csv": f"{long_csv}\n1,2",
        "b/y.parquet/z.csv": short_csv,
    }
    manifest_df = mirror_folder(
        spark, write_tree(tmp_path / "second", second_tree), output, 100
    )
    assert read_output_file(output, "a/x.parquet") == {"n": [7]}
    statuses = zip(second_tree, ["converted", "ragged", "unstorable"])
    assert to_multiset(manifest_df.select("file_path", "status")) == to_multiset(
        statuses
    )
    stale_paths = ["a/gone.parquet", "a/spoilt.parquet", "b/y.parquet"]
    assert to_multiset(find_stale_files(spark, output)) == to_multiset(zip(stale_paths))


def test_empty_source_produces_empty_manifest(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    assert mirror_folder(spark, str(tmp_path / "in"), output).isEmpty()


def test_rejects_output_inside_source_directory(spark, tmp_path, output):
    with pytest.raises(ValueError, match="inside"):
        mirror_folder(spark, str(tmp_path), output)
