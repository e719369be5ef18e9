"""Point-in-time filtering of web captures against URL blocklists and allowlists, as of each fetch time.

A list is a changelog of entries (list_name, pattern, action, listed_at). A pattern is a domain, which also matches
its subdomains, with an optional path prefix: ``example.com`` or ``example.com/ads``.
The action is ``block``, ``allow`` or ``remove``, and applies until the list's next entry for that pattern.

Only built-in Spark functions are used. Timelines are range-partitioned and scanned in parallel to handle skew,
so one host may account for any share of the captures and one pattern may have any number of entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    col,
    collect_set,
    concat,
    desc,
    element_at,
    explode,
    inline,
    least,
    length,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
)

from tiffin.llm.documents import join_lookup_column, unique_column_name
from tiffin.operators.joins import lookup
from tiffin.operators.running import (
    RunningAggregate,
    running_max,
    with_running_aggregates,
)
from tiffin.storage.workspace import materialize_as_table

# In ascending priority, which breaks ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_RULE_KEY_COLUMNS = ("domain", "path", "list_name")
# Optional scheme and user info, host (group 1), optional port, and path (group 2). Browsers treat \ as /.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?[/\\]{2})?(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:\s]*)(?::\d*)?([^?#\s]*)"
_MAX_DNS_LABELS = 127


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each rule's validity intervals as (domain, path, list_name, action, valid_from, valid_to).

    ``valid_to`` is exclusive, and null while the rule is active. Entries without a domain, a timestamp or a known
    action are ignored, repeated entries are deduplicated, and all entries with a null list name form one list.
    """
    action_priority = array_position(lit(list(ACTIONS)), lower(trim("action")))
    changes = (
        entries.select(
            array_join(_labels(col("pattern")), ".").alias("domain"),
            _join_path(_segments(col("pattern"))).alias("path"),
            "list_name",
            col("listed_at").alias("valid_from"),
            action_priority.cast("int").alias("strictness"),
        )
        .filter("domain != '' AND valid_from IS NOT NULL AND strictness > 0")
        .groupBy(*_RULE_KEY_COLUMNS, "valid_from")
        .agg(element_at(lit(list(ACTIONS)), F.max("strictness")).alias("action"))
    )
    next_change = RunningAggregate("valid_from", F.min, least)
    intervals = with_running_aggregates(
        changes, _RULE_KEY_COLUMNS, [desc("valid_from")], {"valid_to": next_change}
    )
    return intervals.filter("action != 'remove'").select(
        *_RULE_KEY_COLUMNS, "action", "valid_from", "valid_to"
    )


def with_effective_rule(
    captures: DataFrame, entries: DataFrame, output_col: str = "ruling"
) -> DataFrame:
    """Add or replace a struct column with the rule in effect for each capture (url, fetched_at) at fetch time.

    Among the active rules, precedence goes to the longest domain, then the longest path, then ``block``
    over ``allow``, then the greatest list name. The struct holds the rule's ``action``, ``list_name``, ``pattern``,
    ``valid_from`` and ``valid_to``, and ``active_rules``, the number of matching rules. It is null if no rule
    matches, e.g. for a capture without a host or a timestamp. Hosts match case-insensitively; paths match exactly
    and on whole segments. No rows are dropped or duplicated.
    """
    intervals = materialize_as_table(validity_intervals(entries))
    active_rules = _join_intervals_as_of(
        _matching_rules(
            captures.select("url", "fetched_at").dropna().distinct(), intervals
        ),
        intervals,
    )
    precedence = struct(
        length("domain"), length("path"), col("action") == "block", "list_name"
    )
    rule = struct(
        "action",
        "list_name",
        concat("domain", "path").alias("pattern"),
        "valid_from",
        "valid_to",
    )
    effective_rule = max_by(rule, precedence).withField("active_rules", F.count("*"))
    join_key = struct("url", "fetched_at")
    rule_lookup = (
        active_rules.groupBy("url", "fetched_at")
        .agg(effective_rule.alias("ruling"))
        .select(join_key, "ruling")
    )
    return join_lookup_column(captures, join_key, rule_lookup, output_col)


def is_blocked(effective_rule: Column) -> Column:
    return effective_rule["action"].eqNullSafe("block")


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter out captures that were blocked at fetch time, leaving the other rows unchanged."""
    rule_col = unique_column_name(captures, "ruling")
    return (
        with_effective_rule(captures, entries, rule_col)
        .filter(~is_blocked(col(rule_col)))
        .drop(rule_col)
    )


def _labels(url: Column) -> Column:
    return array_remove(
        array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""), "*"
    )


def _segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), r"[/\\]"), "")


def _join_path(segments: Column) -> Column:
    return array_join(array_prepend(segments, ""), "/")


def _matching_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each capture with every rule that ever matched it, via equi-joins on domain suffixes and path prefixes."""
    path_depth = size(split("path", "/")) - 1
    depths_by_domain = intervals.groupBy("domain").agg(
        collect_set(path_depth).alias("depths")
    )
    lists_by_pattern = intervals.groupBy("domain", "path").agg(
        collect_set(struct("list_name")).alias("lists")
    )

    label_counts = sequence(lit(1), least(size("labels"), lit(_MAX_DNS_LABELS)))
    suffixes = transform(
        label_counts, lambda count: array_join(F.slice("labels", -count, count), ".")
    )
    domain_candidates = (
        captures.withColumn("labels", _labels(col("url")))
        .filter(size("labels") > 0)
        .select("url", "fetched_at", explode(suffixes).alias("domain"))
    )
    prefixes = transform(
        "depths", lambda depth: _join_path(F.slice(_segments(col("url")), 1, depth))
    )
    path_candidates = lookup(
        domain_candidates, depths_by_domain, "domain", how="inner"
    ).withColumn("path", explode(array_distinct(prefixes)))
    matches = lookup(
        path_candidates.drop("depths"), lists_by_pattern, "domain", "path", how="inner"
    )
    return matches.select("url", "fetched_at", "domain", "path", inline("lists"))


def _join_intervals_as_of(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each match to its rule's latest interval at fetch time, keeping only matches where it is active."""
    interval = struct("valid_from", "valid_to", "action").alias("interval")
    interval_starts = intervals.select(
        *_RULE_KEY_COLUMNS, col("valid_from").alias("fetched_at"), interval
    )
    timeline = matches.unionByName(interval_starts, allowMissingColumns=True)
    # Interval starts have a null URL, so they sort before captures with the same timestamp.
    joined = with_running_aggregates(
        timeline,
        _RULE_KEY_COLUMNS,
        ["fetched_at", "url"],
        {"latest": running_max("interval")},
    )
    is_active = "url IS NOT NULL AND latest IS NOT NULL AND nvl(fetched_at < latest.valid_to, true)"
    return joined.filter(is_active).select(
        "url", "fetched_at", *_RULE_KEY_COLUMNS, "latest.*"
    )
