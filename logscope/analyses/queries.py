"""Entry points that run each analysis on a directory of tables; see `logscope.sources.tables`."""

from pyspark.sql import DataFrame, SparkSession

from logscope.analyses import (
    call_sites,
    callers,
    clocks,
    dashboards,
    errors,
    locks,
    messages,
    raw_lines,
    releases,
    stalls,
    tasks,
    threads,
)
from logscope.sources.tables import read_entries, read_lines, read_table


def parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count parsed lines, malformed lines and invalid header fields per file."""
    return raw_lines.parse_quality(read_lines(spark, tables_dir))


def missing_line_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the line ranges in each log that never reached the collector."""
    return raw_lines.missing_line_ranges(read_lines(spark, tables_dir))


def search_log_lines(
    spark: SparkSession, tables_dir: str, text: str = "pooldrained"
) -> DataFrame:
    """Find lines containing `text`, with their entry header and two context lines on each side."""
    return raw_lines.search_log_lines(read_lines(spark, tables_dir), text)


def stitch_rotated_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return entries and gaps, treating each log's rotated files as one continuous log."""
    return raw_lines.stitch_rotated_logs(read_lines(spark, tables_dir))


def utc_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each service's entries into a single timeline ordered by UTC time."""
    zone_offsets = read_table(spark, tables_dir, "zone_offsets")
    return clocks.utc_timeline(read_entries(spark, tables_dir), zone_offsets)


def out_of_order_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find entries written after an entry with a later timestamp."""
    return clocks.out_of_order_entries(read_entries(spark, tables_dir))


def delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how long entries take to reach the archive, per service and day."""
    zone_offsets = read_table(spark, tables_dir, "zone_offsets")
    return clocks.delivery_lag(read_entries(spark, tables_dir), zone_offsets)


def clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each host's clock skew from its minimum delivery lag."""
    zone_offsets = read_table(spark, tables_dir, "zone_offsets")
    return clocks.clock_skew(read_entries(spark, tables_dir), zone_offsets)


def thread_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each thread's entries into bursts of activity."""
    return threads.thread_bursts(read_entries(spark, tables_dir))


def thread_busy_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each log's threads by busy time and by lifetime."""
    return threads.thread_busy_time(read_entries(spark, tables_dir))


def thread_pool_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the hourly load of each thread pool."""
    return threads.thread_pool_load(read_entries(spark, tables_dir))


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the peak number of concurrently active threads per process."""
    return threads.peak_concurrency(read_entries(spark, tables_dir))


def silent_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find threads that permanently stopped logging while their process kept running."""
    return threads.silent_threads(read_entries(spark, tables_dir))


def sample_thread_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return full timelines for a deterministic 10% sample of threads."""
    return threads.sample_thread_timelines(read_entries(spark, tables_dir))


def query_report_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query the SQL report view for warnings and errors followed by a thread stall."""
    return stalls.stalled_alerts(read_entries(spark, tables_dir))


def stall_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stalled thread's entries just before and after each log's longest stall."""
    return stalls.stall_context(read_entries(spark, tables_dir))


def stall_bystanders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the activity of other threads during each stall."""
    return stalls.stall_bystanders(read_entries(spark, tables_dir))


def process_pauses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect process-wide logging pauses that occur while threads are active."""
    return stalls.process_pauses(read_entries(spark, tables_dir))


def task_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each task's duration and identify tasks that never ended."""
    return tasks.task_durations(read_entries(spark, tables_dir))


def task_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each task to its root task."""
    return tasks.task_lineage(read_entries(spark, tables_dir))


def task_critical_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the longest-running chain of subtasks under each root task."""
    return tasks.task_critical_paths(read_entries(spark, tables_dir))


def deadlock_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find tasks in wait-for cycles and the tasks blocked by them."""
    return tasks.deadlock_groups(read_entries(spark, tables_dir))


def lock_hold_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute hold times and count unreleased acquisitions for each lock."""
    return locks.lock_hold_times(read_entries(spark, tables_dir))


def lock_order_inversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find lock pairs that threads acquire in opposite orders, which can cause deadlocks."""
    return locks.lock_order_inversions(read_table(spark, tables_dir, "lock_entries"))


def lock_wait_blame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute each lock's wait time to the call sites that held it."""
    return locks.lock_wait_blame(read_table(spark, tables_dir, "lock_entries"))


def call_site_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the latency from each call site to the thread's next entry."""
    return call_sites.call_site_latency(read_entries(spark, tables_dir))


def gap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find entries whose gap is far longer than usual for their call site."""
    return call_sites.gap_outliers(read_entries(spark, tables_dir))


def call_site_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the frequency and latency of transitions between call sites."""
    return call_sites.call_site_transitions(read_entries(spark, tables_dir))


def call_site_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each call site by its centrality in the program's control flow."""
    return call_sites.call_site_rank(read_entries(spark, tables_dir))


def package_time_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up busy time along each service's package hierarchy."""
    return call_sites.package_time_tree(read_entries(spark, tables_dir))


def release_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each call site's median gap before and after each deployment."""
    deployments = read_table(spark, tables_dir, "deployments")
    return releases.release_regressions(read_entries(spark, tables_dir), deployments)


def new_messages_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the message templates that a service first logged during each deployment."""
    deployments = read_table(spark, tables_dir, "deployments")
    return releases.new_messages_by_release(
        read_entries(spark, tables_dir), deployments
    )


def account_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute busy time and errors to each account."""
    return callers.account_time(read_entries(spark, tables_dir))


def caller_peak_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each client IP's peak rate over a one-minute sliding window."""
    return callers.caller_peak_rates(read_entries(spark, tables_dir))


def account_ip_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster accounts that share client IPs."""
    return callers.account_ip_clusters(read_entries(spark, tables_dir))


def message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank message templates, with numbers and ids masked, by frequency."""
    return messages.message_templates(read_entries(spark, tables_dir))


def repeated_message_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find runs of consecutive repeated messages within a thread."""
    return messages.repeated_message_runs(read_entries(spark, tables_dir))


def message_field_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily metrics from the numeric name=value pairs in messages."""
    return messages.message_field_stats(read_entries(spark, tables_dir))


def approx_heavy_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the most frequent messages (heavy hitters) across all logs."""
    return messages.approx_heavy_messages(read_entries(spark, tables_dir))


def exception_root_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group stack traces by the exception thrown and its root cause."""
    return errors.exception_root_causes(read_entries(spark, tables_dir))


def hot_stack_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the methods that appear in error stack traces."""
    return errors.hot_stack_frames(read_entries(spark, tables_dir))


def stack_trace_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster error stack traces that differ in only a few frames."""
    return errors.stack_trace_families(read_entries(spark, tables_dir))


def error_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each service's hourly error counts with the preceding day."""
    return errors.error_spikes(read_entries(spark, tables_dir))


def error_precursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how likely a thread is to log an error shortly after each call site."""
    return errors.error_precursors(read_entries(spark, tables_dir))


def level_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate log volume and busy time by service, day and level, with subtotals."""
    return dashboards.level_rollup(read_entries(spark, tables_dir))


def approx_gap_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate gap percentiles per service and day."""
    return dashboards.approx_gap_percentiles(read_entries(spark, tables_dir))


def approx_distinct_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct counts of accounts, client IPs and messages per service and day."""
    return dashboards.approx_distinct_callers(read_entries(spark, tables_dir))
