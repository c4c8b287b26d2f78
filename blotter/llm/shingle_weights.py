"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

One row per shingle would make the shuffle many times larger than the corpus. Instead, the distinct
texts are grouped into *blocks*. Each block sends one request per hash range, with packed arrays of
its distinct shingle hashes and their counts, and receives the corpus-wide counts in the same order.
Even a shingle present in every document is therefore sent only once per block. When there are so
many ranges that requests would shrink to single hashes, intermediate aggregators (*relays*) merge
the requests of many blocks and forward them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64

from blotter.llm.arrays import (
    to_list_array,
    to_lowercase,
    pack_ragged,
    run_offsets,
    iter_text_blocks,
    unpack_ragged,
)
from blotter.llm.corpus import text_digest, text_or_empty
from blotter.llm.shingles import hash_shingles, split_words
from blotter.operators.sizing import get_shuffle_partitions
from blotter.workspace import keeps_only_result, materialize

_REQUEST_SCHEMA = "asker binary, range int, shingles binary, counts binary"
_RESPONSE_SCHEMA = "asker binary, range int, counts binary"


@dataclass(frozen=True)
class CountingLayout:
    """Partitioning settings for counting document frequencies. They don't affect results.

    Each hash range or relay handles the shingles of about ``range_bytes`` of text, and each block
    or relay sends requests to at most ``fan_out`` ranges.
    """

    range_bytes: int = 8 << 20
    fan_out: int = 8192


@dataclass(frozen=True)
class TfIdf:
    """Weights ``(1 + ln tf) * (1 + ln((N + s) / (df + s)))`` for shingles of lower-cased words.

    ``N`` and ``df`` count distinct texts, and ``s = 1 + smoothing * N``. Without smoothing, the
    shared body of a heavily duplicated text would be outweighed by the few words that differ, so
    the largest near-duplicate clusters would be missed. With it, a shingle is only down-weighted
    once it appears in about that fraction of texts, as boilerplate does, regardless of corpus size.
    """

    shingle_words: int = 5
    smoothing: float = 0.01

    def weigh(
        self, term_freqs: np.ndarray, doc_freqs: np.ndarray, num_texts: int
    ) -> np.ndarray:
        prior = 1 + self.smoothing * num_texts
        weights = (1 + np.log(term_freqs)) * (
            1 + np.log((num_texts + prior) / (doc_freqs + prior))
        )
        return weights.astype(np.float32)


class WeightedTexts(NamedTuple):
    """The sorted, distinct shingles and weights of a block's texts, delimited by ``offsets``."""

    digests: pa.Array
    offsets: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    frequencies: np.ndarray


@keeps_only_result
def map_weighted_texts(
    documents: DataFrame,
    tfidf: TfIdf,
    layout: CountingLayout,
    map_fn: Callable[[WeightedTexts], pa.Table],
    schema: str,
) -> DataFrame:
    """Compute shingle weights for the distinct texts and apply ``map_fn`` to each block."""
    blocks = materialize(
        documents.select(text_or_empty().alias("text"))
        .distinct()
        .select(text_digest(), "text")
        .mapInArrow(
            _to_block_rows,
            "digests array<binary>, texts array<string>, n bigint, size bigint",
        )
        .withColumn("block", col("digests")[0]),
        large_rows=True,
    )
    num_texts, total_bytes = blocks.selectExpr(
        "coalesce(sum(n), 0)", "coalesce(sum(size), 0)"
    ).first()
    target_ranges = max(
        get_shuffle_partitions(documents), math.ceil(total_bytes / layout.range_bytes)
    )
    num_ranges = min(target_ranges, layout.fan_out)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block_texts in zip(batch["block"], batch["texts"]):
                shingles = np.sort(_count_terms(block_texts.values, tfidf)[0])
                runs = run_offsets(shingles)
                yield _build_count_requests(
                    block_id, shingles[runs[:-1]], np.diff(runs), num_ranges
                )

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, term_freqs, offsets = _count_terms(block["texts"][0].values, tfidf)
        doc_freqs = _UniqueShingles(shingles).spread(
            _unpack_counts_in_hash_order(responses)
        )
        weights = tfidf.weigh(term_freqs, doc_freqs, num_texts)
        digests = block["digests"][0].values
        return map_fn(WeightedTexts(digests, offsets, shingles, weights, doc_freqs))

    requests = blocks.select("block", "texts").mapInArrow(
        build_requests, _REQUEST_SCHEMA
    )
    responses_by_block = _resolve_count_requests(
        requests, num_ranges, target_ranges, layout.fan_out
    ).groupBy("asker")
    return (
        blocks.groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(process_block, schema)
    )


class _UniqueShingles:
    """The sorted ``distinct`` values of a shingle array, with mappings to and from the original."""

    def __init__(self, shingles: np.ndarray):
        self._order = np.argsort(shingles)
        self._runs = run_offsets(sorted_shingles := shingles[self._order])
        self.distinct = sorted_shingles[self._runs[:-1]]

    def sums(self, counts: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(counts[self._order], self._runs[:-1], dtype=np.int64)
        return np.minimum(sums, np.iinfo(np.uint32).max).astype(np.uint32)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        values = np.empty(len(self._order), group_values.dtype)
        values[self._order] = np.repeat(group_values, np.diff(self._runs))
        return values


def _resolve_count_requests(
    requests: DataFrame, num_ranges: int, target_ranges: int, fan_out: int
) -> DataFrame:
    """Return total counts per request, adding relay levels until ``target_ranges`` is reached."""
    if num_ranges >= target_ranges:
        # The ranges are equal in size, so assign them to partitions round-robin instead of by hash.
        partitioned = requests.repartitionById(
            get_shuffle_partitions(requests), "range"
        )
        by_range = partitioned.groupBy("range")
        return materialize(
            by_range.applyInArrow(
                lambda group: _build_count_responses(group, None), _RESPONSE_SCHEMA
            )
        )
    num_relays = math.ceil(target_ranges / num_ranges)
    num_subranges = num_ranges * min(num_relays, fan_out)
    relay_id = concat_ws("/", "range", pmod(xxhash64("asker"), lit(num_relays))).cast(
        "binary"
    )
    by_relay = materialize(requests.withColumn("relay", relay_id)).groupBy("relay")

    def merge_requests(group: pa.Table) -> pa.Table:
        unique = _UniqueShingles(unpack_ragged(group["shingles"], np.uint64)[0])
        sums = unique.sums(unpack_ragged(group["counts"], np.uint32)[0])
        return pa.table(
            _build_count_requests(
                group["relay"][0], unique.distinct, sums, num_subranges
            )
        )

    responses = _resolve_count_requests(
        by_relay.applyInArrow(merge_requests, _REQUEST_SCHEMA),
        num_subranges,
        target_ranges,
        fan_out,
    )
    return materialize(
        by_relay.cogroup(responses.groupBy("asker")).applyInArrow(
            _build_count_responses, _RESPONSE_SCHEMA
        )
    )


def _to_block_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        offsets = np.array([0, len(block)])
        columns = {
            "digests": to_list_array(block["digest"], offsets),
            "texts": to_list_array(block["text"], offsets),
            "n": [len(block)],
            "size": [block["text"].nbytes],
        }
        yield pa.record_batch(columns)


def _count_terms(
    texts: pa.Array, tfidf: TfIdf
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, their term frequencies, and per-text offsets."""
    words = split_words(*unpack_ragged(to_lowercase(texts)))
    shingles, offsets = hash_shingles(words, tfidf.shingle_words)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def _build_count_requests(
    requester_id: pa.Scalar, shingles: np.ndarray, counts: np.ndarray, num_ranges: int
) -> pa.RecordBatch:
    """Pack sorted shingles and their counts into one request row per non-empty hash range."""
    range_ids = (shingles >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)
    offsets = run_offsets(range_ids)
    columns = {
        "asker": pa.repeat(requester_id, len(offsets) - 1),
        "range": range_ids[offsets[:-1]].astype(np.int32),
        "shingles": pack_ragged(shingles, offsets),
        "counts": pack_ragged(counts.astype(np.uint32), offsets),
    }
    return pa.record_batch(columns)


def _build_count_responses(
    requests: pa.Table, upstream_responses: pa.Table | None
) -> pa.Table:
    """Build responses from a relay's upstream totals, or by summing a full range's requests."""
    shingles, offsets = unpack_ragged(requests["shingles"], np.uint64)
    unique = _UniqueShingles(shingles)
    if upstream_responses is None:
        totals = unique.sums(unpack_ragged(requests["counts"], np.uint32)[0])
    else:
        totals = _unpack_counts_in_hash_order(upstream_responses)
    request_keys = requests.select(["asker", "range"])
    return request_keys.append_column(
        "counts", pack_ragged(unique.spread(totals), offsets)
    )


def _unpack_counts_in_hash_order(responses: pa.Table) -> np.ndarray:
    return unpack_ragged(responses.sort_by("range")["counts"], np.uint32)[0]
