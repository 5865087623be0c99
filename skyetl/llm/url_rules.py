"""URL allowlists and blocklists, applied with a sort-merge range join.

With the domain labels reversed, a host and all its subdomains share a key prefix and so form an
interval in sort order, as do a path and its subpaths. These intervals are either nested or disjoint.
Sorting their endpoints together with the URLs therefore lets one sweep-line pass find every matching
rule, regardless of the number of rules. The first pass matches hosts; the second matches their paths.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    bit_xor,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    getbit,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    reverse,
    right,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from skyetl.functions import alias_columns
from skyetl.llm.columns import TempColumnScope
from skyetl.llm.ordering import (
    aggregate_preceding_ranges,
    range_partition_id,
    range_partition_and_store,
)
from skyetl.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_LEVELS_PER_WORD = 63


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A short list such as ``{"example.org/ads/": "block"}`` as a table of host, path and verdict."""
    rules = []
    for rule, verdict in verdicts.items():
        host, slash, path = rule.partition("/")
        rules.append(struct(lit(host), lit(slash + path), lit(verdict)))
    rule_array = array(*rules).cast(
        "array<struct<host:string,path:string,verdict:string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _host_key(host_col: str) -> Column:
    """Convert ``a.example.org`` to ``org.example.a.``, so only its own and its parent domains' keys prefix it."""
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _path_key(host_col: str, path_col: str) -> Column:
    return concat(host_col, lit("?"), path_col)


def _with_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack``, the lengths of the ``prefixes`` that match each point's ``key``, shortest first.

    Overlapping intervals have different prefix lengths, so the stack is stored as a bitmask with one bit
    per length. Both endpoints of an interval toggle its bit: the start sets it and the end clears it.
    """
    prefixes = prefixes.distinct().withColumn("length", length("key"))
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest rule.
    lengths = sorted(
        row.length for row in prefixes.select("length").distinct().collect()
    ) or [0]
    offsets = range(0, len(lengths), _LEVELS_PER_WORD)
    lengths_by_mask = {
        f"levels_from_{offset}": lengths[offset : offset + _LEVELS_PER_WORD]
        for offset in offsets
    }

    toggles = {}
    for mask_col, mask_lengths in lengths_by_mask.items():
        bit_index = (array_position(lit(mask_lengths), col("length")) - 1).cast("int")
        toggles[mask_col] = when(
            bit_index >= 0, call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    start = col("key").cast("binary")
    endpoints = prefixes.select(
        explode(array(start, concat(start, lit(_UPPER_BOUND_SENTINEL)))).alias("key"),
        *alias_columns(**toggles),
    )
    events = endpoints.withColumn("is_point", lit(False)).unionByName(
        points.withColumns({"key": start, "is_point": lit(True)}),
        allowMissingColumns=True,
    )
    value_cols = [name for name in points.columns if name != "key"]
    events = range_partition_and_store(
        events, ["key", "is_point", xxhash64(*value_cols)], "place"
    )

    scope = TempColumnScope(events)
    preceding_masks = aggregate_preceding_ranges(
        events, "place", bit_xor, **{name: col(name) for name in lengths_by_mask}
    )
    initial_masks = scope.look_up(preceding_masks, range=range_partition_id("place"))
    window = (
        Window.partitionBy(range_partition_id("place"))
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched_lengths = []
    for mask_col, mask_lengths in lengths_by_mask.items():
        mask = scope.keep(
            coalesce(bit_xor(mask_col).over(window), lit(0)).bitwiseXOR(
                initial_masks[mask_col]
            )
        )
        matched_lengths.append(
            F.filter(
                lit(mask_lengths), lambda _, bit_index: getbit(mask, bit_index) == 1
            )
        )
    return (
        scope.finish(stack=concat(*matched_lengths))
        .filter("is_point")
        .select(*value_cols, "stack")
    )


def _canonical_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    keys = alias_columns(
        rule_host=_lower_ascii(col("host")), rule_path=coalesce("path", lit(""))
    )
    is_blocked = bool_or(col("verdict") == BLOCK)
    return valid_rules.groupBy(*keys).agg(
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    )


def _longest_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each (host, path) that has a match."""
    host_matches = (
        _with_matching_prefixes(
            urls.withColumn("key", _host_key("host")),
            rules.select(_host_key("rule_host").alias("key")),
        )
        .select("host", "path", explode("stack").alias("length"))
        .select(
            "host", "path", right(col("host"), col("length") - 1).alias("rule_host")
        )
    )
    path_matches = _with_matching_prefixes(
        host_matches.withColumn("key", _path_key("rule_host", "path")),
        rules.select(_path_key("rule_host", "rule_path").alias("key")),
    )
    longest_prefix = left(col("path"), array_max("stack") - length("rule_host") - 1)
    matches = path_matches.filter(size("stack") > 0).withColumn(
        "rule_path", longest_prefix
    )
    rule = concat("rule_host", "rule_path")
    best_match = F.max(
        struct(length(rule), length("rule_host"), rule.alias("rule"), "verdict")
    )
    return (
        matches.join(rules, ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(best_match.alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each ``url``, the best matching ``rule`` and the ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased; the
    path continues up to ``?`` or ``#``. A row of ``rules`` (host, path, verdict) matches URLs on its host
    or any subdomain whose path starts with the rule's path. The longest rule takes precedence, with ties
    broken by the longer host. Conflicting duplicate rules resolve to block. If no rule matches, ``rule``
    is null and the verdict is ``default``.

    A URL that is null, empty or missing ``://`` has an empty host and path. Long URLs are not truncated,
    and duplicate rows are preserved. A null rule path is treated as empty; rules with a null host or an
    unknown verdict are ignored. Either DataFrame may be empty.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW!r} or {BLOCK!r}.")
    scope = TempColumnScope(pages)
    url = coalesce("url", lit(""))
    url_parts = {
        "host": scope.keep(_lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1))),
        "path": scope.keep(regexp_extract(url, _HOST_AND_PATH, 2)),
    }
    best_matches = _longest_matching_rules(
        scope.rows.select(*alias_columns(**url_parts)).distinct(),
        materialize(_canonical_rules(rules)),
    )
    best_match = scope.look_up(materialize(best_matches), **url_parts)
    return scope.finish(
        **url_parts,
        rule=best_match["rule"],
        verdict=coalesce(best_match["verdict"], lit(default)),
    )
