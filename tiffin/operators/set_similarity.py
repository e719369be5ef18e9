"""Exact top-N set similarity search using Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr

from tiffin.operators.groups import top_n_per_key
from tiffin.operators.joins import lookup
from tiffin.operators.running import with_row_index
from tiffin.storage.workspace import materialize

# Elements that appear in more sets than this are hubs. The threshold affects performance only, not results.
HUB_DEGREE = 200

_SKETCH_WORDS = tuple(f"sketch_{i}" for i in range(8))
_NEIGHBOUR_COUNT = 32
# Floating-point tolerance, so pairs that exactly meet a threshold are not pruned.
_EPSILON = 1e-9


def most_similar_sets(
    memberships: DataFrame, top_n: int, min_shared: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return each set's ``top_n`` Jaccard matches among sets that share at least ``min_shared`` elements.

    ``memberships`` has the integer columns set_id and element. The result has set_id, other_id, shared,
    similarity and rank_no; ties go to the smaller id.

    Candidate pairs are first generated by a self-join on non-hub elements, with each set's hubs stored in an
    array. Their scores give a per-set similarity threshold, which is used to prune the join on hubs.
    """
    members = materialize(memberships.select("set_id", "element").distinct())
    degrees = members.groupBy("element").agg(count("*").alias("degree"))
    members = materialize(lookup(members, degrees, "element"))
    profiles = materialize(
        _describe_sets(members, hub_degree).filter(f"size >= {min_shared}")
    )
    max_hub_count = profiles.agg(F.max("hub_count")).first()[0] or 0

    non_hub_members = members.filter(f"degree BETWEEN 2 AND {hub_degree}")
    pairs = _pairs_through_elements(non_hub_members, min_shared - max_hub_count)
    if max_hub_count >= min_shared:
        pairs = _with_pairs_of_hubs(pairs, profiles, top_n, min_shared, hub_degree)
    return _rank_top_pairs(pairs, profiles, top_n, min_shared).drop("rare")


def _with_pairs_of_hubs(
    pairs: DataFrame, profiles: DataFrame, top_n: int, min_shared: int, block_size: int
) -> DataFrame:
    """Union each set's current top pairs with the hub-only candidates that could still enter its top N."""
    probe_sets = profiles.filter(f"hub_count >= {min_shared}")
    top_pairs = materialize(
        _rank_top_pairs(
            pairs.unionByName(_neighbours(probe_sets)), profiles, top_n, min_shared
        )
    )
    thresholds = top_pairs.filter(f"rank_no = {top_n}").selectExpr(
        "set_id", f"similarity - {_EPSILON} AS bar"
    )
    # Among sets with identical hubs, a smaller set is always at least as similar on hubs alone, so only the
    # ``top_n`` smallest can rank. Keep one extra in case the probe set is itself among them.
    smallest_sets = top_n_per_key(probe_sets, ["hubs"], ["size", "set_id"], top_n + 1)
    probe_sets = lookup(probe_sets, thresholds, "set_id").fillna({"bar": 0})
    return top_pairs.select(*pairs.columns).unionByName(
        _pairs_through_hubs(probe_sets, smallest_sets, min_shared, block_size)
    )


def _describe_sets(members: DataFrame, hub_degree: int) -> DataFrame:
    """Return each set's size, its hubs and their degrees in ascending degree order, and a fixed-size hub sketch."""
    hub_filter = f"FILTER (WHERE degree > {hub_degree})"
    bit_index = f"pmod(hash(element), {64 * len(_SKETCH_WORDS)})"
    sketch_cols = [
        expr(
            f"nvl(bit_or(IF({bit_index} DIV 64 = {i}, shiftleft(1L, {bit_index} % 64), 0)) {hub_filter}, 0) AS {word}"
        )
        for i, word in enumerate(_SKETCH_WORDS)
    ]
    sorted_hubs = expr(
        f"sort_array(collect_list((degree, element)) {hub_filter}) AS listed"
    )
    return (
        members.groupBy("set_id")
        .agg(count("*").alias("size"), sorted_hubs, *sketch_cols)
        .selectExpr(
            "* EXCEPT (listed)",
            "listed.element AS hubs",
            "listed.degree AS degrees",
            "size(listed) AS hub_count",
        )
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *("other_id" if name == "set_id" else f"other_{name}" for name in df.columns)
    )


def _rank_top_pairs(
    pairs: DataFrame, profiles: DataFrame, top_n: int, min_shared: int
) -> DataFrame:
    """Score and rank pairs. ``rare`` counts shared non-hub elements; for duplicate pairs the maximum is correct."""
    profiles = profiles.select("set_id", "size", "hubs")
    pairs = pairs.groupBy("set_id", "other_id").agg(F.max("rare").alias("rare"))
    scored_pairs = (
        lookup(
            lookup(pairs, profiles, "set_id"), _with_other_prefix(profiles), "other_id"
        )
        .withColumn(
            "shared",
            explode(expr("array(rare + size(array_intersect(hubs, other_hubs)))")),
        )
        .filter(f"shared >= {min_shared}")
        .selectExpr(
            "set_id",
            "other_id",
            "shared",
            "shared / (size + other_size - shared) AS similarity",
            "rare",
        )
    )
    return top_n_per_key(
        scored_pairs, ["set_id"], [desc("similarity"), "other_id"], top_n
    )


def _pairs_through_elements(members: DataFrame, min_shared: int) -> DataFrame:
    """Count shared elements per pair, in both directions."""
    return (
        members.select("element", "set_id")
        .join(
            members.selectExpr("element", "set_id AS other_id").hint("merge"), "element"
        )
        .filter("set_id < other_id")
        .groupBy("set_id", "other_id")
        .agg(count("*").alias("rare"))
        .filter(f"rare >= {min_shared}")
        .selectExpr(
            "stack(2, set_id, other_id, other_id, set_id) AS (set_id, other_id)", "rare"
        )
    )


def _neighbours(profiles: DataFrame) -> DataFrame:
    """Sort sets by hubs and pair them within fixed-size blocks, so hub-only sets also get likely candidates."""
    indexed_sets = with_row_index(
        profiles.select("set_id", "size", "hubs"),
        [],
        ["hubs", "size", "set_id"],
        "position",
    )
    blocks = indexed_sets.selectExpr(
        "set_id", f"position DIV {_NEIGHBOUR_COUNT} AS block"
    )
    pairs = blocks.join(blocks.withColumnRenamed("set_id", "other_id"), "block")
    return pairs.filter("set_id != other_id").selectExpr(
        "set_id", "other_id", "0L AS rare"
    )


def _pairs_through_hubs(
    probe_sets: DataFrame, candidate_sets: DataFrame, min_shared: int, block_size: int
) -> DataFrame:
    """Return pairs whose shared hubs alone could reach the probe set's similarity threshold, ``bar``.

    Prefix filtering skips the probe set's n - 1 most frequent hubs, since a pair sharing n hubs must also share
    another one. The join is salted by splitting each hub's sets into blocks. Each differing sketch bit implies
    an unshared hub, which gives an upper bound on the overlap that prunes pairs during the join.
    """
    profile_cols = ("set_id", "size", "hub_count", *_SKETCH_WORDS)
    num_blocks = f"ceil(degree / {block_size})"
    prefix_length = f"CAST(greatest(hub_count - greatest({min_shared}, ceil(bar * size)) + 1, 0) AS INT)"
    probes = probe_sets.selectExpr(
        "*",
        f"inline(slice(arrays_zip(hubs, degrees), 1, {prefix_length})) AS (hub, degree)",
    )
    probes = probes.selectExpr(
        *profile_cols, "bar", "hub", f"pmod(xxhash64(set_id), {num_blocks}) AS block"
    )
    candidates = candidate_sets.selectExpr(
        "*", "inline(arrays_zip(hubs, degrees)) AS (hub, degree)"
    )
    candidates = _with_other_prefix(
        candidates.selectExpr(
            *profile_cols, "hub", f"explode(sequence(0, {num_blocks} - 1)) AS block"
        )
    )

    hamming_distance = " + ".join(
        f"bit_count({word} ^ other_{word})" for word in _SKETCH_WORDS
    )
    max_overlap = f"least(hub_count, other_hub_count, (hub_count + other_hub_count - ({hamming_distance})) DIV 2)"
    required_overlap = f"greatest({min_shared}, bar * (size + other_size) / (1 + bar))"
    join_condition = expr("hub = other_hub AND block = other_block")
    return (
        probes.join(candidates.hint("merge"), join_condition)
        .filter(f"set_id != other_id AND {max_overlap} >= {required_overlap}")
        .selectExpr("set_id", "other_id", "0L AS rare")
    )
