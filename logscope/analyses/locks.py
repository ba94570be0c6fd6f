"""Analyses of logged lock events: hold times, acquisition order and contention.

A *hold* is an acquisition for which the thread's next acquire or release event on that lock is a
release.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from logscope.functions.messages import LOCK_EVENT, LOCK_WAIT_EVENT, extract_group
from logscope.functions.names import extract_service
from logscope.operators.joins import range_join
from logscope.operators.ordering import Running, time_ordering, with_running_totals
from logscope.operators.timing import thread_ordering, timeline, with_gaps
from logscope.sources.tables import CALL_SITE_KEY, THREAD_KEY
from logscope.workspace import materialize


def lock_hold_times(entries: DataFrame) -> DataFrame:
    """Compute hold times and count unmatched acquisitions and releases per service and lock."""
    is_acquire = col("acquires")
    hold_ms = when(_is_hold(), col("time_diff_ms"))
    return (
        _with_next_lock_event(_lock_events(entries))
        .groupBy(extract_service(), "lock_name")
        .agg(
            count(hold_ms).alias("holds"),
            (count_if(is_acquire) - count(hold_ms)).alias("unreleased"),
            (count_if(~is_acquire) - count(hold_ms)).alias("stray_releases"),
            F.sum(hold_ms).alias("total_hold_ms"),
            F.max(hold_ms).alias("max_hold_ms"),
        )
    )


def lock_order_inversions(entries: DataFrame) -> DataFrame:
    """Find lock pairs that a service acquires in both orders, which can cause a deadlock.

    `a_then_b` counts acquisitions of `lock_b` while `lock_a` is held, at any nesting depth, and
    `a_then_b_site` is their most frequent call site; `b_then_a` is the reverse. A file is at risk
    if two of its threads acquired the locks in opposite orders.
    """
    pair_key = ["service", "lock_a", "lock_b"]
    is_forward = col("is_forward")
    nesting_counts = materialize(
        _nested_acquisitions(entries)
        .groupBy(
            extract_service(),
            least("outer_lock", "lock_name").alias("lock_a"),
            greatest("outer_lock", "lock_name").alias("lock_b"),
            (col("outer_lock") < col("lock_name")).alias("is_forward"),
            *THREAD_KEY,
            "site",
        )
        .count(),
        "nestings",
    )
    directions = {"a_then_b": is_forward, "b_then_a": ~is_forward}
    site_sort_key = struct(-col("count"), "site")
    inversions = (
        nesting_counts.groupBy(*pair_key, is_forward, "site")
        .agg(F.sum("count").alias("count"))
        .groupBy(*pair_key)
        .agg(
            *(
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in directions.items()
            ),
            *(
                F.min(when(condition, site_sort_key))["site"].alias(f"{name}_site")
                for name, condition in directions.items()
            ),
        )
        .dropna(subset=list(directions))
    )
    # If a file has both orders and at least two threads, two distinct threads used opposite orders.
    at_risk = (F.min(is_forward) < F.max(is_forward)) & (
        F.min("thread") < F.max("thread")
    )
    file_risks = nesting_counts.groupBy(*pair_key, "file_name").agg(
        at_risk.alias("at_risk")
    )
    risk_counts = file_risks.groupBy(*pair_key).agg(
        count_if("at_risk").alias("files_at_risk")
    )
    return inversions.join(risk_counts, pair_key)


def lock_wait_blame(entries: DataFrame) -> DataFrame:
    """Attribute lock wait time to the call sites where the blocking threads acquired the lock.

    A wait lasts from a request to the thread's next entry, provided that entry is an acquisition or
    refusal of the same lock. Each hold of that lock by another thread in the same file is
    attributed the time it overlaps the wait.
    """
    lock_key = ["file_name", "lock_name"]
    holds = (
        _with_next_lock_event(_lock_events(entries, *CALL_SITE_KEY))
        .filter(_is_hold() & (col("time_diff_ms") > 0))
        .select(
            *lock_key, *CALL_SITE_KEY, "thread", "line_number", "time_ms", "next_ms"
        )
        .toDF(
            *lock_key,
            "holder_class",
            "holder_line",
            "holder",
            "hold",
            "held_from",
            "held_until",
        )
    )
    holds = materialize(holds, "holds")
    waits = materialize(_lock_waits(entries), "waits")

    # Split the interval overlap join into two disjoint cases: the hold starts during the wait
    # (including equal start times), or the wait starts strictly inside the hold.
    held_from = col("held_from")
    waited_from = col("waited_from")
    acquired_during_wait = range_join(
        holds, waits, lock_key, held_from, waited_from, col("waited_until")
    )
    acquired_before_wait = range_join(
        waits, holds, lock_key, waited_from, held_from + 1, col("held_until")
    )
    overlap_ms = least("held_until", "waited_until") - greatest(held_from, waited_from)
    refused_wait = when(col("refused"), col("wait"))
    return (
        acquired_during_wait.unionByName(acquired_before_wait)
        .filter("holder <> waiter")
        .groupBy(extract_service(), "lock_name", "holder_class", "holder_line")
        .agg(
            F.sum(overlap_ms).alias("blocked_ms"),
            F.max(overlap_ms).alias("max_blocked_ms"),
            count_distinct("file_name", "hold").alias("blocking_holds"),
            count_distinct("file_name", "wait").alias("waits"),
            count_distinct("file_name", refused_wait).alias("refused_waits"),
        )
    )


def _lock_events(entries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the timeline of lock acquisitions and releases with a non-null timestamp."""
    return timeline(
        entries.filter(col("message").rlike(LOCK_EVENT)),
        extract_group(LOCK_EVENT, 1).alias("lock_name"),
        (extract_group(LOCK_EVENT, 2) == "acquired").alias("acquires"),
        *columns,
    ).filter("time_ms IS NOT NULL")


def _with_next_lock_event(events: DataFrame, **lead_columns: str) -> DataFrame:
    ordering = time_ordering(events, [*THREAD_KEY, "lock_name"])
    return with_gaps(events, ordering, next_acquires="acquires", **lead_columns)


def _is_hold() -> Column:
    return col("acquires") & ~col("next_acquires")


def _nested_acquisitions(entries: DataFrame) -> DataFrame:
    """Pair each acquisition with every other lock (`outer_lock`) its thread was holding.

    Events are joined on their per-thread sequence number, since a stuck clock yields tied
    timestamps.
    """
    events = _lock_events(entries, concat_ws(":", *CALL_SITE_KEY).alias("site"))
    numbered = with_running_totals(
        events.distinct(), thread_ordering(events), turn=Running.sum(lit(1))
    )
    paired = _with_next_lock_event(materialize(numbered, "lock-events"), release="turn")
    acquisitions = materialize(paired.filter("acquires"), "acquisitions")
    holds = acquisitions.filter(_is_hold()).selectExpr(
        *THREAD_KEY, "lock_name AS outer_lock", "turn + 1 AS first_inside", "release"
    )
    inner_locks = acquisitions.select(*THREAD_KEY, "lock_name", "site", "turn")
    range_columns = map(col, ("turn", "first_inside", "release"))
    return range_join(inner_locks, holds, THREAD_KEY, *range_columns).filter(
        "lock_name <> outer_lock"
    )


def _lock_waits(entries: DataFrame) -> DataFrame:
    lock_name = extract_group(LOCK_WAIT_EVENT, 1)
    event_type = extract_group(LOCK_WAIT_EVENT, 2)
    events = timeline(entries, lock_name.alias("lock_name"), event_type.alias("step"))
    return (
        with_gaps(events, next_lock="lock_name", next_step="step")
        .filter("step = 'requested' AND next_step <> step AND next_lock = lock_name")
        .filter("time_diff_ms > 0")
        .selectExpr(
            "file_name",
            "lock_name",
            "thread AS waiter",
            "line_number AS wait",
            "time_ms AS waited_from",
            "next_ms AS waited_until",
            "next_step = 'refused' AS refused",
        )
    )
