"""Edit-distance similarity join that avoids an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

from tiffin.operators.joins import lookup


def similar_texts(
    df: DataFrame, group_col: str, text_col: str, max_edits: int
) -> DataFrame:
    """Return (group, first, second, edits) for distinct strings in the same group at most ``max_edits`` apart.

    If the shorter string is split into ``max_edits + 1`` segments, at least one appears unedited in the longer
    string at nearly the same position (Li et al., "Pass-Join", 2011). Strings are joined on those segments, which
    takes a fixed number of rows per string regardless of its length. There are no false negatives.
    """
    texts = df.select(group_col, text_col).toDF("group", "text").distinct()
    texts = lookup(
        texts,
        texts.groupBy("group").count().filter("count > 1"),
        "group",
        how="left_semi",
    )
    segments = range(max_edits + 1)
    # At least one unedited segment has, on each side, no more edits than there are segments on that side.
    probes = [
        (length_diff, segment, shift)
        for length_diff in segments
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    segment_hashes = _pieces(
        texts, [(0, segment, 0) for segment in segments], len(segments)
    )
    return (
        _pieces(texts, probes, len(segments))
        .join(
            segment_hashes.withColumnRenamed("text", "shorter").hint("merge"),
            ["piece", "group"],
        )
        .filter("(length(shorter), shorter) < (length(text), text)")
        .selectExpr(
            "group",
            "least(shorter, text) AS first",
            "greatest(shorter, text) AS second",
        )
        .withColumn("edits", levenshtein("first", "second", max_edits))
        .filter("edits >= 0")
        .distinct()
        .withColumnRenamed("group", group_col)
    )


def _pieces(
    texts: DataFrame, probes: list[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    """Hash one substring per probe, using the segment bounds of a string ``longer_by`` shorter, offset by ``shift``."""
    probes_sql = ", ".join(f"struct{probe}" for probe in probes)
    shorter_length = "(length(text) - longer_by)"
    start, end = (
        f"CAST({shorter_length} * {index_expr} DIV {num_segments} AS INT)"
        for index_expr in ("segment", "(segment + 1)")
    )
    return (
        texts.selectExpr(
            "group",
            "text",
            f"inline(array({probes_sql})) AS (longer_by, segment, shift)",
        )
        .filter(f"{shorter_length} >= 0 AND {start} + shift >= 0")
        .selectExpr(
            f"xxhash64(group, {shorter_length}, segment, substr(text, {start} + shift + 1, {end} - {start})) AS piece",
            "group",
            "text",
        )
    )
