"""Build manifests of archive members and detect duplicate deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from blotter.operators.joins import lookup_join
from blotter.workspace import keeps_only_result, materialize


def with_checksum(members: DataFrame) -> DataFrame:
    """Add the ``size_bytes`` and ``sha256`` checksum of each member's content."""
    return members.selectExpr(
        "*",
        "bigint(octet_length(file_bytes)) AS size_bytes",
        "sha2(file_bytes, 256) AS sha256",
    )


@keeps_only_result
def repeated_members(members: DataFrame) -> DataFrame:
    """Return non-empty members that duplicate earlier content, along with its first occurrence.

    Checksums are shuffled instead of file contents, and each is aggregated to its first delivery
    before the join, so the join produces one row per copy however often a file was delivered.
    """
    content_keys = ["sha256", "size_bytes"]
    delivery_key = struct("fetched_at", "archive_id", "file_path")
    manifest = materialize(
        with_checksum(members).drop("file_bytes").filter("size_bytes > 0")
    )
    first_deliveries = (
        manifest.groupBy(content_keys)
        .agg(F.min(delivery_key).alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup_join(manifest, first_deliveries, content_keys).filter(
        delivery_key != col("first")
    )
    return duplicates.selectExpr(
        "archive_id",
        "file_path",
        "first.archive_id AS first_archive_id",
        "first.file_path AS first_file_path",
        "size_bytes",
    )
