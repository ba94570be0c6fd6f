"""Match URLs against host and path rules using only built-in Spark functions.

A rule matches its host and all subdomains when the URL path starts with the rule's path. Reversing
the host labels and appending the path turns each rule into a key prefix, and therefore an interval
of sorted keys. These intervals are either nested or disjoint. One sweep over the sorted boundaries
tracks the stack of open rules; a second merges in the URLs and assigns each the rule at the top of
the stack at its position.

Neither side is broadcast, and each URL is paired with at most one rule per host suffix, so this
scales to any number of rules. The sweeps run in parallel over range partitions of the keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract,
    reverse,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logscope.llm.columns import (
    lower_ascii,
    one_based_range,
    make_struct,
    with_struct_fields,
    left_join_lookup,
)
from logscope.operators.ordering import Ordering, Running, with_running_totals
from logscope.workspace import materialize

# Sorts after every key with the same prefix, because this byte never occurs in UTF-8.
_END_OF_PREFIX = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url"
) -> DataFrame:
    """Add each URL's `host` and `path`, the longest matching `rule`, and the `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path ends before `?` or `#`. Both
    are empty if the URL is null or has no `://`. If no rule matches, `rule` is null and the verdict
    is `default`. Every row gets a verdict, including duplicates.

    Args:
        rules: Columns `host`, `path` and `verdict`. A rule's name is its host followed by its path.
            Ties in length go to the longer host, then to `block` over `allow`. A null path is
            treated as empty, and rules without a host or verdict are ignored.
    """
    parsed_pages = with_struct_fields(pages, _parse_host_and_path(url))
    rules = materialize(_deduplicate_rules(rules), "url-rules")
    max_labels = rules.agg(F.max("labels")).first()[0] or 0

    join_key = struct("host", "path")
    probes = _host_suffix_keys(
        parsed_pages.select(join_key.alias("place")).distinct(), max_labels
    )
    events = _innermost_rules_at_boundaries(rules).unionByName(
        probes, allowMissingColumns=True
    )
    last_boundary = Running.max(when(isnull("place"), struct("key", "rule")))
    merged = _with_running_totals(
        events.withColumn("is_probe", isnotnull("place")), "is_probe", top=last_boundary
    )
    matches = merged.filter("is_probe AND top.rule IS NOT NULL").groupBy("place")
    best_matches = matches.agg(F.max("top.rule").alias("best"))

    rule_lookup = best_matches.select(
        "place", col("best.name").alias("rule"), "best.verdict"
    )
    joined = left_join_lookup(parsed_pages, join_key, rule_lookup)
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def _parse_host_and_path(url: str) -> Column:
    parts = (regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2))
    host, path = (coalesce(part, lit("")) for part in parts)
    return make_struct(host=lower_ascii(host), path=path)


def _reversed_labels(host: Column | str) -> Column:
    return reverse(split(host, r"\."))


def _build_prefix_key(labels: Column, path: Column | str) -> Column:
    """Build a binary sort key from host labels and a path.

    Hosts cannot contain a slash, so ending the host with one keeps `org` from matching `organic`.
    """
    return concat(array_join(labels, "."), lit("/"), path).cast("binary")


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one `rule` struct per `key`, sortable by precedence, and its count of host `labels`."""
    host = lower_ascii("host")
    path = coalesce("path", lit(""))
    name = concat(host, path)
    labels = _reversed_labels(host)
    lengths = {"length": F.length(name), "host_length": F.length(host)}
    rule = make_struct(**lengths, name=name, verdict=col("verdict"))
    return (
        rules.filter(col("host").rlike(r"\A[^/]+\z") & isnotnull("verdict"))
        .groupBy(_build_prefix_key(labels, path).alias("key"))
        .agg(F.max(rule).alias("rule"), F.max(size(labels)).alias("labels"))
    )


def _host_suffix_keys(parsed_urls: DataFrame, max_labels: int) -> DataFrame:
    """Generate a `key` for each host suffix that is short enough to match a rule's host."""
    labels = _reversed_labels("place.host")
    lengths = one_based_range(least(size(labels), lit(max_labels)))
    keys = transform(
        lengths,
        lambda length: _build_prefix_key(F.slice(labels, 1, length), "place.path"),
    )
    return parsed_urls.select("place", explode(keys).alias("key"))


def _innermost_rules_at_boundaries(rules: DataFrame) -> DataFrame:
    """Return each interval boundary's `key` with the innermost `rule` open after it, or null.

    The stack height is the running sum of pushes and pops, and the top of the stack is the rule
    last pushed at that height.
    """
    pushes = rules.select("key", "rule", lit(1).alias("step"))
    pops = rules.select(concat("key", lit(_END_OF_PREFIX)), lit(None), lit(-1))
    boundaries = _with_running_totals(pushes.union(pops), height=Running.sum("step"))
    last_push = Running.max(
        when(col("step") > 0, struct("key", "rule")), per=("height",)
    )
    return _with_running_totals(boundaries, top=last_push).select("key", "top.rule")


def _with_running_totals(
    events: DataFrame, *tiebreakers: str, **totals: Running
) -> DataFrame:
    """Add running `totals` over all events, ordered by `key` and then the `tiebreakers` columns.

    Events are split into balanced range partitions and processed in parallel. Salting with a row
    hash lets equal keys span partitions. Spark picks the range boundaries by sampling, so the
    partitions are materialized first to keep them stable.
    """
    sort_columns = ["key", *tiebreakers]
    partitioned = events.repartitionByRange(*sort_columns, xxhash64(*events.columns))
    partitioned = materialize(
        partitioned.withColumn("key_range", spark_partition_id()), "key-ranges"
    )
    return with_running_totals(
        partitioned, Ordering([], sort_columns, ["key_range"]), **totals
    ).drop("key_range")
