"""Resumable end-to-end pipeline runs: stage deliveries, merge them and publish the reports."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from blotter.operators.csv_files import IngestRules
from blotter.operators.reports import PERCENT_TOLERANCE
from blotter.plans.ingest import DeliveryRefused, ingest
from blotter.plans.merging import merge_output, stage_tables
from blotter.plans.publishing import PublishResult, publish
from blotter.schemas import INCIDENT, OUTCOME
from blotter.sources.archives import MIN_ARCHIVE_BYTES, unzip
from blotter.sources.report_store import read_report, list_published_reports
from blotter.sources.stores import OutputLayout, merged_table, read_staged
from blotter.workspace import read_marker, write_marker

logger = logging.getLogger(__name__)

STAGES = ("staging", "merge", "reports")


@dataclass(frozen=True)
class RunResult:
    """The previously completed stages, and the publish result if this call published reports."""

    reused: tuple[str, ...]
    publication: PublishResult | None


@dataclass(frozen=True)
class Run:
    """A pipeline run that writes to an output folder.

    Each stage is marked complete in ``_progress`` only after it has overwritten its outputs.
    Rerunning with the same ``run_id`` skips completed stages; any other ID starts from scratch.
    The last stage remains incomplete as long as any report fails validation.
    """

    spark: SparkSession
    output: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    tolerance: float = PERCENT_TOLERANCE
    retries: int = 1

    def from_archives(
        self,
        archives: DataFrame,
        min_bytes: int = MIN_ARCHIVE_BYTES,
        rules: IngestRules = IngestRules(),
    ) -> RunResult:
        """Run on downloaded archives. Undersized and unreadable ones are listed in the audit."""
        return self.execute(
            lambda: ingest(unzip(archives, min_bytes), self.output, rules)
        )

    def from_tables(
        self, raw_incidents: DataFrame, raw_outcomes: DataFrame, until: str = STAGES[-1]
    ) -> RunResult:
        """Run on raw tables that are already parsed into columns."""
        return self.execute(
            lambda: stage_tables(raw_incidents, raw_outcomes, self.output), until
        )

    def execute(
        self, staging: Callable[[], object], until: str = STAGES[-1]
    ) -> RunResult:
        """Run the pending stages through ``until``. ``staging`` must write both staged tables."""
        layout = OutputLayout(self.output)
        actions = {
            "staging": staging,
            "merge": lambda: merge_output(self.spark, self.output),
            "reports": lambda: publish(
                self.spark, layout.merged, layout.reports, self.tolerance
            ),
        }
        reused_stages = self.finished_stages()
        # Invalidate any other run's progress marker before modifying its outputs.
        self._record(reused_stages)
        publish_result = None
        for stage_index in range(len(reused_stages), STAGES.index(until) + 1):
            result = self._attempt(STAGES[stage_index], actions[STAGES[stage_index]])
            publish_result = result if isinstance(result, PublishResult) else None
            if not (publish_result and publish_result.failed):
                self._record(STAGES[: stage_index + 1])
        return RunResult(reused_stages, publish_result)

    def finished_stages(self) -> tuple[str, ...]:
        """Return the stages that this run has completed."""
        run_id, *stages = (read_marker(self.spark, self._progress) or "").split("\n")
        return tuple(
            stage for stage in STAGES if stage in stages and run_id == self.run_id
        )

    def output_counts(self, reused: tuple[str, ...] = ()) -> DataFrame:
        """Return the row count and a ``reused`` flag for each output of the completed stages."""
        completed_stages = self.finished_stages()
        if not completed_stages:
            raise ValueError(
                f"Run {self.run_id} has finished no stage in {self.output}"
            )
        counts = [
            df.agg(
                lit(name).alias("output_name"),
                count("*").alias("row_count"),
                lit(stage in reused).alias("reused"),
            )
            for stage in completed_stages
            for name, df in self._outputs(stage).items()
        ]
        return reduce(DataFrame.unionByName, counts)

    def _outputs(self, stage: str) -> dict[str, DataFrame]:
        spark = self.spark
        layout = OutputLayout(self.output)
        if stage == "staging":
            kinds = (INCIDENT, OUTCOME)
            return {
                f"staged_{k}s": read_staged(spark, layout.staged(k), k) for k in kinds
            }
        if stage == "merge":
            return {"merged": merged_table(spark, layout.merged).read()}
        report_names = list_published_reports(spark, layout.reports)
        return {name: read_report(spark, layout.reports, name) for name in report_names}

    def _attempt(self, stage: str, action: Callable[[], object]) -> object:
        for _ in range(self.retries):
            try:
                return action()
            except DeliveryRefused:
                raise
            except Exception:
                logger.exception("Stage %s failed and is tried again", stage)
        return action()

    @property
    def _progress(self) -> str:
        return f"{self.output}/_progress"

    def _record(self, stages: tuple[str, ...]) -> None:
        write_marker(self.spark, self._progress, "\n".join([self.run_id, *stages]))
