"""Load attribution by account and client IP address. Background work has neither."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    grouping,
    struct,
    timestamp_millis,
    when,
    zeroifnull,
)

from logscope.functions.levels import is_error
from logscope.functions.times import MINUTE_MS, period_start, working_gap
from logscope.operators.counting import (
    deduplicate_lines,
    sum_where,
    sum_columns,
    partial_distinct_counts,
)
from logscope.operators.graphs import connected_components
from logscope.operators.joins import with_group_totals
from logscope.operators.timing import parse_timestamps, timeline, with_gaps
from logscope.workspace import materialize


def account_time(entries: DataFrame) -> DataFrame:
    """Return each account's entry and error counts, working time and most time-consuming class."""
    account = col("account_id")
    file_name = col("file_name")
    class_name = col("class_name")
    subtotals = (
        with_gaps(timeline(entries, account, class_name, is_error()))
        .filter(account != "")
        .groupingSets(
            [[account, file_name], [account, class_name]],
            account,
            file_name,
            class_name,
        )
        .agg(
            (grouping(file_name) == 0).alias("by_file"),
            count("*").alias("entries"),
            count_if("is_error").alias("errors"),
            F.sum(working_gap()).alias("busy_ms"),
        )
    )
    by_file = col("by_file")
    busy_ms = col("busy_ms")
    top_class = F.min(
        when(~by_file & busy_ms.isNotNull(), struct(-busy_ms, class_name, busy_ms))
    )
    return subtotals.groupBy(account).agg(
        sum_where(by_file, "entries").alias("entries"),
        sum_where(by_file, "errors").alias("errors"),
        count_if(by_file).alias("files"),
        sum_where(by_file, "busy_ms").alias("busy_ms"),
        top_class["class_name"].alias("top_class"),
        top_class["busy_ms"].alias("top_class_ms"),
    )


def caller_peak_rates(entries: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Return each IP's peak sliding-window count across all logs, and when it was first reached.

    Per-millisecond counts are replicated to their own time bucket and the next. Each bucket then
    has all the rows its windows need, and at most one row per millisecond, even for a hot key.
    """
    time_ms = col("time_ms")
    bucket_start = period_start(col("time_ms"), window_ms)
    bucket_window = Window.partitionBy("period", "ip").orderBy(time_ms)
    running_count, expired_count = (
        F.sum("count").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, -offset_ms)
        )
        for offset_ms in (0, window_ms)
    )
    rolling_count = col("recent")
    return (
        deduplicate_lines(
            parse_timestamps(entries.filter(col("ip") != "")), "ip", time_ms
        )
        .filter(time_ms.isNotNull())
        .groupBy("ip", time_ms)
        .count()
        .withColumn("period", explode(array(bucket_start, bucket_start + window_ms)))
        .withColumn("recent", running_count - zeroifnull(expired_count))
        .filter(time_ms >= col("period"))
        .groupBy("ip")
        .agg(
            F.sum("count").alias("entries"),
            F.max(rolling_count).alias("peak_entries"),
            timestamp_millis(F.min(struct(-rolling_count, time_ms))["time_ms"]).alias(
                "peak_at"
            ),
        )
    )


def account_ip_clusters(entries: DataFrame) -> DataFrame:
    """Cluster accounts into connected components based on shared IP addresses.

    Accounts that share an IP are linked to its lowest account id rather than pairwise, so the edge
    count for a widely shared IP is linear in its number of accounts.
    """
    caller_entries = entries.filter((col("account_id") != "") & (col("ip") != ""))
    account_ips = partial_distinct_counts(caller_entries, "account_id", "ip").groupBy(
        "account_id", "ip"
    )
    account_ips = materialize(
        account_ips.agg(F.sum("entries").alias("entries")), "uses"
    )
    ip_stats = materialize(
        account_ips.groupBy("ip").agg(
            F.min("account_id").alias("id"), F.sum("entries").alias("used")
        ),
        "addresses",
    )
    edges = account_ips.join(ip_stats, "ip").selectExpr(
        "account_id AS source", "id AS target"
    )
    account_totals = ip_stats.groupBy("id").agg(
        count("*").alias("ips"), *sum_columns("used")
    )
    accounts = connected_components(edges).join(account_totals, "id", "left")
    return with_group_totals(
        materialize(
            accounts.toDF("account_id", "cluster_id", "ips", "used"), "accounts"
        ),
        ["cluster_id"],
        cluster_accounts=count("*"),
        cluster_ips=F.sum("ips"),
        cluster_entries=F.sum("used"),
    ).drop("ips", "used")
