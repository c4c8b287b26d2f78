"""Test helpers for building small input datasets and comparing results."""

import io
import uuid
import warnings
import zipfile
from collections import Counter, namedtuple
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError

from blotter import settings
from blotter.sources import tables

# Low thresholds let small test inputs exercise the code paths for large and skewed data.
JOIN_STRATEGIES = {
    "broadcast": {},
    "salted": {
        settings.EVEN_INPUT_BYTES.key: "0",
        settings.BROADCAST_ROWS.key: "0",
        settings.HOT_KEY_ROWS.key: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
}

RAW_TABLES = {
    "incidents": tables.RAW_INCIDENTS,
    "outcomes": tables.RAW_OUTCOMES,
    "reissued": tables.REISSUED_INCIDENTS,
    "files": tables.RAW_FILES,
    "archives": tables.RAW_ARCHIVES,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

Shuffled = namedtuple("Shuffled", "rows bytes")


def day_timestamp(offset_days):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def incident(crime_id, **overrides):
    return {
        "crime_id": crime_id,
        "crime_month": "2021-01",
        "reported_by": "North",
        "longitude": -1.5,
        "latitude": 52.5,
        "street": "Mill Lane",
        "crime_type": "Burglary",
        "last_outcome_category": "Open",
        "source_file": "feed/2021-01/north.csv",
        **overrides,
    }


def outcome(crime_id, outcome_type="Charged", **overrides):
    return {
        "crime_id": crime_id,
        "outcome_month": "2021-02",
        "reported_by": "North",
        "outcome_type": outcome_type,
        "source_file": "feed/2021-02/north-outcomes.csv",
        **overrides,
    }


def as_bytes(content):
    return content.encode() if isinstance(content, str) else content


def file_rows(tree):
    return [
        {
            "file_path": path,
            "modified_at": day_timestamp(0),
            "file_bytes": as_bytes(content),
        }
        for path, content in tree.items()
    ]


def archive_rows(*archives):
    return [
        {
            "archive_id": archive_id,
            "fetched_at": day_timestamp(archive_id),
            "archive_bytes": content,
        }
        for archive_id, content in enumerate(archives, 1)
    ]


def zipped(entries, compression=zipfile.ZIP_DEFLATED):
    """Return ZIP bytes for a dict or a list of (name, content) pairs. Names may be duplicated."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.simplefilter("ignore")
        for name, content in entries.items() if isinstance(entries, dict) else entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_tree(folder, tree):
    for path, content in tree.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(as_bytes(content))
    return str(folder)


def write_tables(folder, **rows_by_table):
    """Append each raw table's rows as one Parquet file. Create omitted tables empty if missing."""
    for table_key, table in RAW_TABLES.items():
        fields = (field.split() for field in table.schema.split(", "))
        schema = pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
        )
        table_dir = Path(folder, f"{table.name}.parquet")
        rows = rows_by_table.get(table_key, [])
        if rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                table_dir / f"{uuid.uuid4()}.parquet",
            )
    return str(folder)


def create_raw_df(spark, folder, table_key, rows):
    """Write the rows to an isolated raw table and read it back as a DataFrame."""
    data_dir = write_tables(Path(folder, uuid.uuid4().hex), **{table_key: rows})
    return RAW_TABLES[table_key].read(spark, data_dir)


def read_rows(data_dir, table_key):
    return pq.read_table(
        Path(data_dir, f"{RAW_TABLES[table_key].name}.parquet")
    ).to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the raw tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES.values():
            path = Path(data_dir, f"{table.name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats to nine significant digits."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_matches_sql(actual, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert to_multiset(actual) == to_multiset(expected)


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle(spark, action):
    """Run the action and return the total shuffle write records and bytes of its jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {
        s.stageId(): s
        for job in jobs
        for s in _get_job_stages(job, jvm_sc.statusStore())
    }.values()
    assert stages, "The action ran no job"
    return Shuffled(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


def list_data_files(folder):
    """Return a table's Parquet data file paths, relative to the table directory."""
    paths = (path.relative_to(folder) for path in Path(folder).rglob("part-*.parquet"))
    return {str(path) for path in paths if not str(path).startswith("_")}


def _get_job_stages(job, status_store):
    """Return the job's stages. Long sessions may evict skipped stages, which wrote no data."""
    stages = []
    for stage_id in job.stageIds:
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    completed = sum(stage.status().name() == "COMPLETE" for stage in stages)
    assert (
        completed >= status_store.job(job.jobId).numCompletedStages()
    ), "A stage that ran is unknown"
    return stages


def _normalize_value(value):
    if isinstance(value, float):
        return "nan" if value != value else float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value
