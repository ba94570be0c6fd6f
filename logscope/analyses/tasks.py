"""Analyses of task events parsed from log messages. Task ids are global across files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    timestamp_millis,
    when,
)

from logscope.functions.messages import TASK_BEGIN, TASK_END, TASK_WAIT, extract_group
from logscope.operators.graphs import find_roots, ring_structure
from logscope.operators.joins import with_group_totals
from logscope.operators.timing import parse_timestamps
from logscope.sources.tables import LINE_KEY, THREAD_KEY
from logscope.workspace import materialize


def task_events(entries: DataFrame) -> DataFrame:
    """Extract task begin and end events that have a valid timestamp.

    Only end events have a `status`. Duplicates are not removed.
    """
    message = col("message")
    task_entries = entries.filter(message.rlike(TASK_BEGIN) | message.rlike(TASK_END))
    return (
        parse_timestamps(task_entries)
        .filter("time_ms IS NOT NULL")
        .select(
            *LINE_KEY,
            "thread",
            "time_ms",
            coalesce(extract_group(TASK_BEGIN, 1), extract_group(TASK_END, 1)).alias(
                "task_id"
            ),
            extract_group(TASK_END, 2).alias("status"),
        )
    )


def task_durations(entries: DataFrame) -> DataFrame:
    """Compute each task's duration from earliest begin to latest end; null if either is missing."""
    time_ms = col("time_ms")
    is_begin = col("status").isNull()
    start_ms = F.min(when(is_begin, time_ms))
    end_ms = F.max(when(~is_begin, time_ms))
    return (
        task_events(entries)
        .distinct()
        .groupBy("task_id")
        .agg(
            count_if(is_begin).alias("attempts"),
            timestamp_millis(start_ms).alias("began_at"),
            timestamp_millis(end_ms).alias("ended_at"),
            F.min(when(~is_begin, struct(-time_ms, "status")))["status"].alias(
                "status"
            ),
            (end_ms - start_ms).alias("duration_ms"),
            count_distinct(*THREAD_KEY).alias("threads"),
        )
    )


def task_lineage(entries: DataFrame) -> DataFrame:
    """Resolve each task to its root ancestor, which may have no begin event of its own.

    Root, depth and tree size are null for tasks whose parent chain contains a cycle.
    """
    tasks = materialize(_task_parents(entries), "tasks")
    lineage = find_roots(tasks.withColumn("weight", lit(0)))
    lineage_with_sizes = with_group_totals(lineage, ["root"], tree_tasks=count("*"))
    return tasks.join(lineage_with_sizes, "id", "left").selectExpr(
        "id AS task_id", "parent AS parent_id", "root AS root_id", "depth", "tree_tasks"
    )


def task_critical_paths(entries: DataFrame) -> DataFrame:
    """Find the chain of subtasks with the longest total duration under each root task."""
    durations = task_durations(entries).selectExpr("task_id AS id", "duration_ms")
    tasks = (
        _task_parents(entries)
        .join(durations, "id", "left")
        .select("id", "parent", greatest("duration_ms", lit(0)).alias("weight"))
    )
    tasks = materialize(tasks, "tasks")
    return (
        find_roots(tasks)
        .join(tasks, "id")
        .groupBy("root")
        .agg(
            F.min(struct(-col("cost"), "id", "cost", "depth")).alias("last"),
            F.sum("weight").alias("tree_ms"),
        )
        .selectExpr(
            "root AS root_id",
            "last.id AS last_task_id",
            "last.cost AS path_ms",
            "last.depth AS path_steps",
            "tree_ms",
        )
    )


def deadlock_groups(entries: DataFrame) -> DataFrame:
    """Classify tasks as `deadlocked` (in a wait-for cycle), `blocked` (waiting on one) or `clear`.

    A deadlock group is a strongly connected component, identified by its lowest task id.
    """
    wait_edges = entries.filter(col("message").rlike(TASK_WAIT)).select(
        extract_group(TASK_WAIT, 1).alias("source"),
        extract_group(TASK_WAIT, 2).alias("target"),
    )
    tasks = materialize(
        ring_structure(materialize(wait_edges.distinct(), "waits")), "tasks"
    )
    is_deadlocked = col("ring").isNotNull()
    return with_group_totals(
        tasks, ["ring"], lowest=F.min("id"), size=count("*")
    ).select(
        col("id").alias("task_id"),
        when(is_deadlocked, "deadlocked")
        .when(col("reaches_ring"), "blocked")
        .otherwise("clear")
        .alias("state"),
        when(is_deadlocked, col("lowest")).alias("group_id"),
        when(is_deadlocked, col("size")).alias("group_size"),
    )


def _task_parents(entries: DataFrame) -> DataFrame:
    """Return the lowest parent id for each started task, with or without a valid timestamp."""
    return (
        entries.filter(col("message").rlike(TASK_BEGIN))
        .groupBy(extract_group(TASK_BEGIN, 1).alias("id"))
        .agg(F.min(extract_group(TASK_BEGIN, 2)).alias("parent"))
    )
