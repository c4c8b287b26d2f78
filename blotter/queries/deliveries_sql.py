"""DuckDB SQL equivalents of the `blotter.queries.deliveries` queries that don't parse files."""

from blotter.queries.inputs_sql import is_month

_WITH_LEAF_FILES = """
WITH files AS (
    SELECT file_path, octet_length(file_bytes) AS size_bytes,
           regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           string_split(file_path, '/')[-1] AS file_name
    FROM raw_files
), leaf_files AS (
    SELECT *, string_split(folder, '/')[-1] AS folder_name FROM files
    WHERE NOT EXISTS (
        SELECT 1 FROM files deeper
        WHERE starts_with(deeper.folder, files.folder || '/')
           OR (files.folder = '' AND deeper.folder != '')
    )
)"""

CHECK_ARCHIVE_SIZES = """
SELECT archive_id, octet_length(archive_bytes) AS size_bytes,
       octet_length(archive_bytes) >= 1000000 AS accepted
FROM raw_archives"""

DISCOVER_SOURCE_FILES = f"""{_WITH_LEAF_FILES}
SELECT file_path, file_name, folder_name AS source_month,
       CASE WHEN contains(file_name, 'outcomes') THEN 'outcome' ELSE 'incident' END AS kind,
       ends_with(file_name, '.csv') AS is_csv, size_bytes
FROM leaf_files"""

CHECK_MONTH_FOLDERS = f"""{_WITH_LEAF_FILES}
SELECT folder, folder_name, count(*) AS file_count,
       regexp_full_match(folder_name, '[0-3]{{4}}-[0-9]{{2}}') AS pattern_ok,
       {is_month("folder_name")} AS calendar_ok
FROM leaf_files GROUP BY folder, folder_name"""
