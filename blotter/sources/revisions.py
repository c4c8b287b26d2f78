"""A merge-on-read table that stores small, scattered updates separately from its base files."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter import settings, workspace
from blotter.operators.joins import LookupTable
from blotter.sources.partitioned import PartitionedTable


@dataclass(frozen=True)
class RevisedTable(PartitionedTable):
    """A partitioned table with *revisions* that replace rows with matching ``keys``.

    A revision is a Parquet folder under ``_revisions`` containing only the new rows, which avoids
    write amplification. Reads use the latest revision for each key. External readers see revisions
    only after `compact` merges them into the base partitions. Revision folders are reused after
    compaction.
    """

    keys: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        return self._revised(super().read(), self._revisions())

    def read_partitions(self, values: Sequence[str]) -> DataFrame:
        if (revisions_df := self._revisions()) is not None:
            revisions_df = revisions_df.filter(
                col(self.partition_by).isin(list(values))
            )
        return self._revised(super().read_partitions(values), revisions_df)

    def revise(self, updates_df: DataFrame) -> None:
        """Upsert rows as a revision, matching on keys and partition. This is idempotent."""
        self.recover()
        if self.starts_empty and not self.is_written():
            self.overwrite(updates_df)
            return
        folder = self._folder(self._open_revisions())
        workspace.write_and_reload(
            (
                updates_df.sortWithinPartitions(self.sort_by)
                if self.sort_by
                else updates_df
            ),
            folder,
        )
        workspace.write_marker(self.spark, f"{folder}/_since", self._since())

    def compact(self) -> None:
        """Merge all revisions into the affected partitions without changing read results."""
        self.recover()
        if (revisions_df := self._revisions()) is None:
            return
        empty_df = workspace.create_empty_df(self.spark, self.schema)
        base_table = PartitionedTable(
            self.spark, self.path, self.schema, self.partition_by, sort_by=self.sort_by
        )
        base_table.upsert(
            self._revised(empty_df, revisions_df),
            revisions_df.select(self._key).distinct(),
        )
        workspace.write_marker(self.spark, self._compacted, uuid.uuid4().hex)

    def compact_if_due(self) -> None:
        """Run `compact` once ``MAX_OPEN_REVISIONS`` is reached, since revisions slow down reads."""
        if self._open_revisions() >= settings.MAX_OPEN_REVISIONS.get(self.spark):
            self.compact()

    @property
    def _key(self) -> list[str]:
        return [self.partition_by, *self.keys]

    @property
    def _revision_root(self) -> str:
        return f"{self.path}/_revisions/rows"

    @property
    def _compacted(self) -> str:
        return f"{self.path}/_revisions/compacted"

    def _folder(self, revision: int) -> str:
        return f"{self._revision_root}/_revision={revision}"

    def _since(self) -> str:
        """Return the marker value that identifies revisions committed since the last compaction."""
        return f"compaction {workspace.read_marker(self.spark, self._compacted)}"

    def _open_revisions(self) -> int:
        current_marker = self._since()
        markers = (
            workspace.read_marker(self.spark, f"{self._folder(n)}/_since")
            for n in count()
        )
        return next(
            revision
            for revision, marker in enumerate(markers)
            if marker != current_marker
        )

    def _revisions(self) -> DataFrame | None:
        if not (num_open_revisions := self._open_revisions()):
            return None
        df = self.spark.read.schema(f"{self.schema}, _revision int").parquet(
            self._revision_root
        )
        return df.filter(col("_revision") < num_open_revisions)

    def _revised(self, base_df: DataFrame, revisions_df: DataFrame | None) -> DataFrame:
        if revisions_df is None:
            return base_df
        max_revision_df = revisions_df.groupBy(self._key).agg(
            F.max("_revision").alias("_newest")
        )
        revision_lookup = LookupTable(max_revision_df, self._key)
        latest_df = revision_lookup.join(revisions_df, "inner").filter(
            "_revision = _newest"
        )
        unchanged_df = revision_lookup.join(base_df, "left_anti")
        return unchanged_df.select(base_df.columns).union(
            latest_df.select(base_df.columns)
        )
