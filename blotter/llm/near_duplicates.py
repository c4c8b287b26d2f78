"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

Two texts share an *edge* if their weighted Jaccard similarity reaches the threshold. A *class* is
a cluster of documents connected by edges or by identical texts.

1. Deduplicate identical texts and weight their shingles against the whole corpus.
2. Prune texts that cannot reach the threshold: the fraction of a text's weight shared with any
   other text is an exact upper bound on its similarity. Compute signatures for the rest by
   consistent weighted sampling, and hash them in bands into LSH *buckets*.
3. Compare each bucket's members with its *pivot*, the member with the highest shared weight
   fraction. This connects a group of duplicates with one comparison per duplicate.
4. If a bucket still spans several classes, compare its *unmatched* members (those outside the
   largest class) with all its members, so no match within a bucket is lost, whatever its size.

Comparisons run in tiles of bounded size, which emit only edges that merge two classes.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from blotter.llm.components import connected_components
from blotter.llm.corpus import low_footprint_scope, text_digest, with_row_struct
from blotter.llm.near_duplicate_tasks import (
    ROUNDING_TOLERANCE,
    SKETCH_SCHEMA,
    compare_tiles,
    sketch_block,
)
from blotter.llm.shingle_weights import CountingLayout, TfIdf, map_weighted_texts
from blotter.llm.weighted_sampling import WeightedMinHashSampler
from blotter.operators.joins import lookup_join, shuffle_join
from blotter.operators.sizing import get_shuffle_partitions
from blotter.workspace import keeps_only_result, materialize


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the default bands, a pair at the default threshold has a 1 in 20 million chance of sharing
    no bucket. Each side of a tile holds about ``tile_shingles`` shingles; this setting does not
    affect results.
    """

    threshold: float = 0.8
    weights: TfIdf = TfIdf()
    bands: int = 32
    band_rows: int = 4
    seed: int = 0
    tile_shingles: int = 50_000
    counting: CountingLayout = CountingLayout()


def find_near_duplicate_classes(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` per document, including duplicates.

    The class id is the smallest non-null ``doc_id`` in the class. A text shorter than the shingle
    size is treated as one shingle. A text with no words matches only identical texts, and null is
    treated as empty.
    """
    digests = documents.select("doc_id", text_digest())
    return shuffle_join(
        digests, _find_duplicated_texts(documents, config), ["digest"], "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one full row per class, whose ``doc_id`` is the class id. Break ties by row content."""
    duplicates = _find_duplicated_texts(documents, config)
    joined = shuffle_join(
        with_row_struct(documents, text_digest()), duplicates, ["digest"], "left"
    )
    is_canonical = col("is_kept") & col("class_id").eqNullSafe(col("row.doc_id"))
    unique_rows = joined.filter(
        isnull("class_size") | (is_canonical & ~col("is_repeated"))
    )
    if duplicates.filter("is_kept AND is_repeated").isEmpty():
        return unique_rows.select("row.*")
    tied_rows = joined.filter(is_canonical & col("is_repeated")).groupBy("digest")
    deduplicated = tied_rows.agg(min_by("row", col("row").cast("string")).alias("row"))
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _find_duplicated_texts(
    documents: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return class metadata, keyed by ``digest``, for texts whose class has more than one row."""
    with low_footprint_scope(documents.sparkSession):
        return _describe_classes(documents, config)


@keeps_only_result
def _describe_classes(documents: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    sampler = WeightedMinHashSampler(config.bands * config.band_rows, config.seed)
    sketch_fn = partial(sketch_block, config.threshold, sampler, config.band_rows)
    sketches = map_weighted_texts(
        documents, config.weights, config.counting, sketch_fn, SKETCH_SCHEMA
    )
    roots = _cluster_sketches(sketches, config).withColumnRenamed("node", "digest")

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest", "count")
    texts = (
        documents.groupBy(text_digest(), "doc_id")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("rows"), F.min(sort_key).alias("first"))
    )
    texts = texts.join(roots, "digest", "left").withColumn(
        "root", coalesce("root", "digest")
    )
    texts = materialize(texts)
    classes = texts.groupBy("root").agg(
        F.sum("rows").alias("class_size"), F.min("first").alias("kept")
    )
    return shuffle_join(
        texts, materialize(classes.filter("class_size > 1")), ["root"]
    ).selectExpr(
        "digest",
        "kept.doc_id AS class_id",
        "class_size",
        "kept.digest = digest AS is_kept",
        "kept.count > 1 AS is_repeated",
    )


def _cluster_sketches(sketches: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller node."""
    # Two texts can reach the threshold only if the sum of their slack values is non-negative.
    min_shared_ratio = (
        2 * config.threshold / (1 + config.threshold) - ROUNDING_TOLERANCE
    )
    slack = (col("shared") - min_shared_ratio * col("total")).alias("slack")
    pivot_key = struct(col("shared") / col("total"), "node").alias("typical")
    members = sketches.select(
        "node", "size", slack, pivot_key, explode("buckets").alias("bucket")
    )

    roots = connected_components(
        _compare_candidates(_build_pivot_tiles(members, config), sketches, config)
    )
    clustered = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    unmatched_tiles = materialize(_build_unmatched_tiles(clustered, config))
    if unmatched_tiles.isEmpty():
        return roots
    merged = connected_components(
        _compare_candidates(unmatched_tiles, sketches, config)
    )
    remapped = lookup_join(roots, merged.toDF("root", "new_root"), ["root"], "left")
    return remapped.selectExpr("node", "coalesce(new_root, root) AS root").union(merged)


def _build_pivot_tiles(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Build tiles pairing each bucket's pivot with its members, deduplicated across buckets."""
    pivots = members.groupBy("bucket").agg(
        F.max("typical")["node"].alias("pivot"), count("*").alias("n")
    )
    pairs = materialize(
        shuffle_join(members, materialize(pivots.filter("n > 1").drop("n")), ["bucket"])
        .filter("node != pivot")
        .select("pivot", "node", "size")
        .distinct()
    )
    salt_counts = pairs.groupBy("pivot").agg(
        _lanes(F.sum("size"), config).alias("lanes")
    )
    pairs_with_counts = lookup_join(pairs, salt_counts, ["pivot"])
    tile = xxhash64("pivot", _node_salt("lanes")).alias("tile")
    tiles = pairs_with_counts.select(
        tile, expr("stack(2, pivot, true, node, false) AS (node, asks)")
    )
    return tiles.distinct().withColumn("root", col("node"))


def _build_unmatched_tiles(
    members: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Build tiles for a salted cross join of each bucket's unmatched members and candidates."""
    class_stats = members.groupBy("bucket", "root").agg(
        count("*").alias("n"),
        F.sum("size").alias("size"),
        F.max("slack").alias("slack"),
    )
    bucket_stats = class_stats.groupBy("bucket").agg(
        F.max(struct("size", "root"))["root"].alias("main"),
        F.max("slack").alias("best_slack"),
        # Two-member buckets were already fully compared in the pivot pass.
        expr("count(*) > 1 AND sum(n) > 2 AS is_open"),
    )
    members = materialize(
        shuffle_join(members, materialize(bucket_stats.filter("is_open")), ["bucket"])
        .filter("slack + best_slack >= 0")
        .selectExpr(
            "bucket", "node", "root", "size", "slack", "root != main AS is_stray"
        )
    )
    grids = members.groupBy("bucket").agg(
        expr("max(slack) FILTER (WHERE is_stray) AS stray_slack"),
        _lanes(expr("sum(size) FILTER (WHERE is_stray)"), config).alias("rows"),
        _lanes(F.sum("size"), config).alias("columns"),
    )
    grid_members = lookup_join(members, grids.filter("rows > 0"), ["bucket"])

    def assign_tiles(
        condition: str, is_query: bool, axis: str, row: Column, column: Column
    ) -> DataFrame:
        replicas = grid_members.filter(condition).selectExpr(
            "*", f"explode(sequence(0, {axis} - 1)) AS lane"
        )
        tile = xxhash64("bucket", row, column).alias("tile")
        return replicas.select(tile, "node", lit(is_query).alias("asks"), "root")

    queries = assign_tiles("is_stray", True, "columns", _node_salt("rows"), col("lane"))
    candidates = assign_tiles(
        "slack + stray_slack >= 0", False, "rows", col("lane"), _node_salt("columns")
    )
    return queries.union(candidates)


def _lanes(shingle_count: Column, config: NearDuplicateConfig) -> Column:
    return ceil(shingle_count / config.tile_shingles)


def _node_salt(salt_count_col: str) -> Column:
    return pmod(xxhash64("node"), salt_count_col)


def _compare_candidates(
    tiles: DataFrame, sketches: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return edges between the roots of similar query and candidate nodes in each tile."""
    return (
        tiles.join(sketches.select("node", "total", "shingles", "weights"), "node")
        .drop("node")
        .repartition(get_shuffle_partitions(tiles), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(compare_tiles, config.threshold), "a binary, b binary")
    )
