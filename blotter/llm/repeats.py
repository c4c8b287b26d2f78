"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A *window* is ``min_bytes`` consecutive UTF-8 bytes of one text. It is repeated if the same bytes
occur at any other position, in the same text or another. All bytes of such a window are removed.

The corpus is sharded so that identical windows always land in the same shard:

1. A window's *anchor* is its minimizer (the n-gram with the lowest hash), so identical windows have
   the same anchor. Adjacent windows usually share an anchor, and such a run is called a *piece*.
2. Only pieces whose anchor occurs more than once can contain a repeat. These are extracted and
   deduplicated with a count, so a million copies of a passage are shuffled and sorted only once.
3. Anchors that are still skewed are split using the surrounding bytes.
4. The pieces are repartitioned by anchor. Each shard's suffix and longest common prefix (LCP)
   arrays, built by external induced sorting, separate its repeated windows from its unique ones.

Hashes are only used to route pieces. Repeats are detected by comparing the actual bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
    zip_with,
)

from blotter.llm import repeat_tasks
from blotter.llm.corpus import (
    low_footprint_scope,
    text_digest,
    text_or_empty,
    with_row_struct,
)
from blotter.llm.spill import MemoryBudget
from blotter.operators.joins import LookupTable, shuffle_join
from blotter.operators.sizing import get_shuffle_partitions
from blotter.workspace import keeps_only_result, materialize

# Max windows per piece in each round of splitting skewed anchors. Each divides the previous size.
_SPLIT_WINDOWS = (64, 8, 1)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length, plus partitioning and memory settings that don't affect results."""

    min_bytes: int = 400
    crowded_anchor_bytes: int = 256 << 10
    shard_bytes: int = 64 << 20
    memory: MemoryBudget = MemoryBudget()

    def __post_init__(self):
        if self.min_bytes < 8:
            raise ValueError("A repeated passage must have at least 8 bytes")


def cut_repeats(
    documents: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    Spans are sorted, maximal byte ranges ``[start, stop)``. Repeats are detected on the original
    input, and every occurrence is removed. Null text is treated as empty, and text shorter than
    ``min_bytes`` is unchanged. Otherwise, duplicate rows count as repeats and lose all their text.
    """
    df = documents.select("doc_id", text_digest(), _raw_text())
    return _with_spans(df, find_repeats(documents, config)).select(
        "doc_id",
        F.length("raw").cast("bigint").alias("n_bytes"),
        "spans",
        _concat_outside_spans(lambda place, _: place).cast("binary").alias("kept"),
    )


def remove_repeats(
    documents: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans reported by `cut_repeats` from ``text``, keeping all rows and columns.

    Characters that partially overlap a span are also removed. Null text stays null.
    """
    df = _with_spans(
        with_row_struct(documents, text_digest(), _raw_text()),
        find_repeats(documents, config),
    )
    text = when(isnotnull("row.text"), _concat_outside_spans(_snap_to_char_boundary))
    return df.select(col("row").withField("text", text).alias("row")).select("row.*")


def find_repeats(
    documents: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return the repeated ``spans`` of each distinct text that has any, keyed by ``digest``."""
    texts = documents.select(text_digest(), _raw_text()).filter(
        F.length("raw") >= config.min_bytes
    )
    with low_footprint_scope(documents.sparkSession):
        return _find_repeats(texts, config)


@keeps_only_result
def _find_repeats(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    candidates = _find_shared_anchor_runs(texts, config)
    start = col("run.start")
    num_windows = expr("(run.stop - run.start) DIV run.copies")
    pieces = (
        shuffle_join(texts, candidates, ["digest"])
        .withColumn("run", explode("runs"))
        .select(
            "digest",
            "run.*",
            _slice_windows("raw", start, num_windows, config).alias("piece"),
        )
    )
    balanced_pieces = reduce(
        DataFrame.unionByName, _split_skewed_anchors(pieces, config)
    )
    find_unique_windows = partial(
        repeat_tasks.unique_windows, config.min_bytes, config.shard_bytes, config.memory
    )
    unique_runs = (
        balanced_pieces.repartition(get_shuffle_partitions(texts), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_unique_windows, repeat_tasks.WINDOWS_SCHEMA)
    )

    # A candidate window is repeated unless it was found to be unique, which can only happen in a
    # piece with no duplicates. Results therefore don't need to be joined back to the duplicates.
    candidate_runs = candidates.select("digest", inline("runs")).select(
        unique_runs.columns
    )
    signed = candidate_runs.withColumn("sign", lit(1)).union(
        unique_runs.withColumn("sign", lit(-1))
    )
    runs = signed.groupBy("digest").agg(
        expr("collect_list(struct(start, stop, sign)) AS runs")
    )
    compute_spans = partial(repeat_tasks.covered_spans, config.min_bytes)
    return runs.mapInArrow(compute_spans, repeat_tasks.SPANS_SCHEMA)


@keeps_only_result
def _find_shared_anchor_runs(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    find_runs = partial(repeat_tasks.anchor_runs, config.min_bytes)
    runs = materialize(
        texts.withColumnRenamed("raw", "text").mapInArrow(
            find_runs, repeat_tasks.RUN_SCHEMA
        )
    )
    anchor_counts = runs.groupBy("anchor").agg(F.sum("copies").alias("uses"))
    shared_anchors = materialize(anchor_counts.filter("uses > 1").select("anchor"))
    return (
        shuffle_join(runs, shared_anchors, ["anchor"], "left_semi")
        .groupBy("digest")
        .agg(expr("collect_set(struct(anchor, offset, start, stop, copies)) AS runs"))
    )


def _split_skewed_anchors(
    pieces: DataFrame, config: RepeatSearchConfig
) -> Iterator[DataFrame]:
    """Yield DataFrames of deduplicated pieces, splitting anchors that exceed the byte threshold."""
    for max_windows in (size for size in _SPLIT_WINDOWS if size < config.min_bytes):
        pieces = materialize(_deduplicate_pieces(pieces))
        sizes = pieces.groupBy("anchor").agg(F.sum(F.length("piece")).alias("bytes"))
        skewed_anchors = sizes.filter(
            col("bytes") > config.crowded_anchor_bytes
        ).select("anchor")
        skewed_anchors = materialize(skewed_anchors)
        if skewed_anchors.isEmpty():
            yield pieces
            return
        skew_lookup = LookupTable(skewed_anchors, ["anchor"])
        yield skew_lookup.join(pieces, "left_anti")
        pieces = _split_pieces(
            skew_lookup.join(pieces, "left_semi"), max_windows, config
        )
    # Each remaining piece is a single window, and its anchor is the hash of all its bytes.
    yield _deduplicate_pieces(pieces)


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Merge identical pieces and sum their counts. Location only matters for unique pieces."""
    location = [F.min(name).alias(name) for name in ("digest", "start")]
    return pieces.groupBy("anchor", "offset", "piece").agg(
        F.sum("copies").alias("copies"), *location
    )


def _split_pieces(
    pieces: DataFrame, max_windows: int, config: RepeatSearchConfig
) -> DataFrame:
    """Split each piece into groups of up to ``max_windows`` windows by distance to the anchor.

    The new anchor is the hash of the *core*, the bytes shared by all possible windows in a group.
    Identical windows have their anchor at the same offset, so they still get the same core.
    """
    offset = col("offset")
    last = F.length("piece") - config.min_bytes
    distances = sequence(
        floor((offset - last) / max_windows) * max_windows, offset, lit(max_windows)
    )
    core_start = offset - col("nearest")
    first = greatest(core_start - max_windows + 1, lit(0))
    core = substring(
        "piece", (core_start + 1).cast("int"), config.min_bytes - max_windows + 1
    )
    return pieces.withColumn("nearest", explode(distances)).select(
        xxhash64(core).alias("anchor"),
        (offset - first).alias("offset"),
        _slice_windows(
            "piece", first, least(core_start, last) - first + 1, config
        ).alias("piece"),
        "copies",
        "digest",
        (col("start") + first).alias("start"),
    )


def _slice_windows(
    col_name: str, start: Column, num_windows: Column, config: RepeatSearchConfig
) -> Column:
    length = num_windows + config.min_bytes - 1
    return substring(col_name, (start + 1).cast("int"), length.cast("int"))


def _raw_text() -> Column:
    return text_or_empty().cast("binary").alias("raw")


def _with_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    joined = shuffle_join(df, spans, ["digest"], "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def _concat_outside_spans(snap_fn: Callable[[Column, int], Column]) -> Column:
    """Concatenate the segments outside the spans. ``snap_fn`` may move their boundaries inward."""

    def extract_segment(start: Column, stop: Column) -> Column:
        start = snap_fn(start.cast("int"), 1)
        stop = snap_fn(stop.cast("int"), -1)
        return substring("raw", start + 1, stop - start).cast("string")

    starts = array_prepend("spans.stop", lit(0).cast("bigint"))
    stops = array_append("spans.start", F.length("raw").cast("bigint"))
    return array_join(zip_with(starts, stops, extract_segment), "")


def _snap_to_char_boundary(place: Column, direction: int) -> Column:
    """Move byte offset ``place`` to the nearest UTF-8 character boundary in ``direction``."""
    candidates = [place + direction * step for step in range(4)]
    is_continuation = [
        substring("raw", pos + 1, 1).between(b"\x80", b"\xbf") for pos in candidates
    ]
    return coalesce(
        *(when(~flag, pos) for flag, pos in zip(is_continuation, candidates)), place
    )
