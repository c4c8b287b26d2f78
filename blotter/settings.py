"""Size thresholds for selecting execution strategies. None of them affects results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden in the Spark session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Above this size, a table of files is decoded without being repartitioned first.
EVEN_INPUT_BYTES = ConfigurableLimit("spark.blotter.evenInputBytes", 1 << 40)

# A lookup table is broadcast only if it is within both limits.
BROADCAST_ROWS = ConfigurableLimit("spark.blotter.broadcastRows", 1_000_000)
BROADCAST_BYTES = ConfigurableLimit("spark.blotter.broadcastBytes", 64 << 20)

# A join key with roughly this many rows or more is treated as skewed and split across tasks.
HOT_KEY_ROWS = ConfigurableLimit("spark.blotter.hotKeyRows", 200_000)

# A stream compacts a table once it has this many uncompacted revisions.
MAX_OPEN_REVISIONS = ConfigurableLimit("spark.blotter.openRevisions", 100)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
