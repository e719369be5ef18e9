"""Hamming distance search over 64-bit fingerprints using multi-index hashing (Norouzi et al., 2012).

Each fingerprint is split into two segments, each the key of an index table. Two fingerprints within distance r
differ in at most r // 2 bits of the first segment or at most (r - 1) // 2 bits of the second. Each fingerprint
therefore probes the small Hamming balls around its segments, and candidates are verified on the full distance.

Thousands of near-duplicates can share a segment, and joining on such a skewed bucket would compare all pairs.
Fingerprints in skewed ("crowded") buckets are instead matched on Hamming balls around the full fingerprint, where
each key holds only the few fingerprints close to it. Both strategies preserve connectivity.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    expr,
    shiftrightunsigned,
    when,
)

from tiffin.operators.joins import lookup
from tiffin.storage.workspace import materialize_as_table

BUCKET_LIMIT = 32

_SEGMENT_BITS = 32


def hamming_links(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return (fingerprint, neighbour) edges among the distinct values of a materialized BIGINT ``fingerprint`` column.

    Every edge has a Hamming distance of at most ``max_distance`` (0 to 3), and any two fingerprints within that
    distance are connected directly or transitively. ``bucket_limit`` only affects the search strategy.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3")
    entries = _table_entries(fingerprints)
    skewed_buckets = (
        entries.groupBy("bucket")
        .agg((count("*") > bucket_limit).alias("crowded"))
        .filter("crowded")
    )
    entries = materialize_as_table(
        lookup(entries, skewed_buckets, "bucket").fillna({"crowded": False})
    )
    candidates = _fetched_from_tables(entries, max_distance).unionByName(
        _link_via_midpoints(
            entries.filter("crowded").select("fingerprint").distinct(), max_distance
        )
    )
    return candidates.filter(
        bit_count(col("fingerprint").bitwiseXOR(col("neighbour"))).between(
            1, max_distance
        )
    )


def _hamming_ball_masks(n_bits: int, radius: int) -> Column:
    """Return all XOR masks that flip up to ``radius`` of the lowest ``n_bits`` bits; empty for a negative radius."""
    masks = (
        sum(1 << bit for bit in flipped)
        for size in range(radius + 1)
        for flipped in combinations(range(n_bits), size)
    )
    signed_literals = ", ".join(
        f"{mask - 2**64 if mask >= 2**63 else mask}L" for mask in masks
    )
    return expr(f"CAST(array({signed_literals}) AS ARRAY<BIGINT>)")


def _table_entries(fingerprints: DataFrame) -> DataFrame:
    """Return one row per fingerprint and index table. The bucket is the segment value prefixed by the table number."""
    low_bucket = col("fingerprint").bitwiseAND(2**_SEGMENT_BITS - 1)
    high_bucket = shiftrightunsigned("fingerprint", _SEGMENT_BITS) + 2**_SEGMENT_BITS
    return fingerprints.select(
        "fingerprint", explode(array(low_bucket, high_bucket)).alias("bucket")
    )


def _fetched_from_tables(entries: DataFrame, max_distance: int) -> DataFrame:
    """Return candidate pairs in which at least one fingerprint is in a non-skewed bucket.

    If neither bucket is skewed, only the higher bucket key probes the lower, which halves the number of probes.
    """
    low_masks, high_masks = (
        _hamming_ball_masks(_SEGMENT_BITS, (max_distance - table) // 2)
        for table in (0, 1)
    )
    masks = when(col("bucket") < 2**_SEGMENT_BITS, low_masks).otherwise(high_masks)
    probes_df = (
        entries.withColumn("flips", explode(masks))
        .filter("crowded OR (bucket ^ flips) <= bucket")
        .selectExpr("bucket ^ flips AS bucket", "fingerprint")
    )
    index_df = entries.filter("NOT crowded").selectExpr(
        "bucket", "fingerprint AS neighbour"
    )
    return probes_df.join(index_df, "bucket").drop("bucket")


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link all fingerprints that share a midpoint to the minimum fingerprint within that midpoint's inner radius."""
    inner_radius = max_distance // 2
    exploded_df = fingerprints.withColumn(
        "flips", explode(_hamming_ball_masks(64, max_distance - inner_radius))
    )
    min_neighbour = F.min(
        expr(f"IF(bit_count(fingerprint ^ point) <= {inner_radius}, fingerprint, NULL)")
    )
    return exploded_df.selectExpr("fingerprint", "fingerprint ^ flips AS point").select(
        "fingerprint",
        min_neighbour.over(Window.partitionBy("point")).alias("neighbour"),
    )
