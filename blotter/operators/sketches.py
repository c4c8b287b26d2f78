"""Approximate aggregations that scan every row but shuffle only bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
    substring,
    xxhash64,
)

from blotter.functions.geo import is_valid_point
from blotter.functions.months import is_month
from blotter.operators.joins import lookup_join
from blotter.operators.staging import drop_missing_keys
from blotter.workspace import keeps_only_result, materialize

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# A signature of this many ids has a standard error of 0.8% in counts and 0.4 points in rates.
_SIGNATURE_IDS = 16_384
_HASH_RANGE = float(1 << 63)
# Parallelism of the first merge level for the frequent-items sketches.
_MERGE_GROUPS = 256
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_monthly_id_sketches(incidents: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the crime ids for each district and calendar month.

    Sketches from later deliveries can be appended, even for a month that already has one.
    """
    return (
        incidents.filter(is_month("crime_month"))
        .groupBy("reported_by", "crime_month")
        .agg(hll_sketch_agg(xxhash64("crime_id"), _HLL_BITS).alias("sketch"))
    )


def estimate_distinct_crimes_by_year(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``crimes`` per district and year from sketches. Null marks a subtotal."""
    return (
        sketches.withColumn("crime_year", substring("crime_month", 1, 4).cast("int"))
        .cube("reported_by", "crime_year")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("crimes"))
    )


def find_frequent_ids(raw_incidents: DataFrame, min_share: float = 0.0002) -> DataFrame:
    """Return every id with at least ``min_share`` of the keyed rows, and none with under half that.

    Uses a single scan with frequent-items sketches, merged in two levels. The sketches have enough
    counters to overcount an id by at most ``0.3 * min_share`` of the rows.
    """
    num_counters = math.ceil(9 / min_share)
    max_ids = math.ceil(2 / min_share)
    partial_sketches = (
        drop_missing_keys(raw_incidents)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(crime_id, {num_counters}) AS sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so empty partitions create no buffer, which the sketch can't serialize.
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_ids})"
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(top_k_sql).alias("leaders"), F.sum("rows").alias("rows")
    )
    return (
        merged.selectExpr("inline_outer(leaders) AS (crime_id, estimated_rows)", "rows")
        .filter(col("estimated_rows") >= 0.9 * min_share * col("rows"))
        .drop("rows")
    )


@keeps_only_result
def match_rates(
    incidents: DataFrame, outcomes: DataFrame, signature_size: int = _SIGNATURE_IDS
) -> DataFrame:
    """Estimate each district's distinct ``crimes`` and the fraction that have an outcome.

    Each district gets a k-minimum-values (KMV) signature of about ``signature_size`` of its
    smallest id hashes. Small districts keep every hash, so their results are exact. The outcomes
    are semi-joined to the signatures, so neither table is shuffled.
    """
    id_hash = shiftrightunsigned(xxhash64("crime_id"), 1).alias("id_hash")
    hashed_ids = incidents.select("reported_by", id_hash)
    sample_fraction = least(lit(1.0), signature_size / approx_count_distinct("id_hash"))
    districts = hashed_ids.groupBy("reported_by").agg(sample_fraction.alias("coverage"))
    signatures = materialize(
        lookup_join(hashed_ids, districts, ["reported_by"])
        .filter(col("id_hash") <= col("coverage") * _HASH_RANGE)
        .distinct()
    )
    matches = lookup_join(
        outcomes.select(id_hash), signatures.select("id_hash"), ["id_hash"], "semi"
    )
    return (
        signatures.join(
            matches.distinct().withColumn("matched", lit(True)), "id_hash", "left"
        )
        .groupBy("reported_by")
        .agg(
            expr("bigint(round(sum(1 / coverage))) AS crimes"),
            expr("count(matched) / count(*) AS match_rate"),
        )
    )


def estimate_district_extents(raw_incidents: DataFrame) -> DataFrame:
    """Estimate each district's center (median point) and bounds (1st and 99th percentiles)."""
    quantiles = (
        percentile_approx(axis, [0.01, 0.5, 0.99], _QUANTILE_ACCURACY).alias(axis)
        for axis in ("latitude", "longitude")
    )
    return (
        raw_incidents.filter(isnotnull("reported_by") & is_valid_point())
        .groupBy("reported_by")
        .agg(count("*").alias("points"), *quantiles)
        .selectExpr(
            "reported_by",
            "points",
            "latitude[0] AS south",
            "latitude[1] AS mid_latitude",
            "latitude[2] AS north",
            "longitude[0] AS west",
            "longitude[1] AS mid_longitude",
            "longitude[2] AS east",
        )
    )
