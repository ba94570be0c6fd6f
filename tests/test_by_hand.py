"""Test queries on small synthetic inputs against results hand-computed from their specs."""

import math
from datetime import date

import pytest

from logscope.catalog import QUERIES
from tests.builders import (
    timestamp_at,
    make_entry,
    make_header,
    collect_sorted_rows,
    format_log_timestamp,
)
from tests.odd_tables import write_tables

LOG = "shop-1.log"
DAY = date(2026, 1, 5)
DAY_MS = 86_400_000
A, B = ("app.A", "1"), ("app.B", "1")
STACK_TRACE = "ms=7 ms=9\na.TopError: x\n\tat a.F()\nCaused by: b.RootException\n\tat a.G()\n\tat a.F()"

# Thread a has gaps of exactly a minute and just over; b has tied timestamps and an out-of-order line.
TIMELINE = [
    make_entry(1, 0, thread="a"),
    make_entry(2, 1_000, thread="b", account_id=""),
    make_entry(3, 1_000, thread="a", class_name="app.B"),
    make_entry(4, 6_000, thread="b", class_name="app.B", account_id=None),
    make_entry(5, 7_000, thread="a", log_level="ERROR", message=STACK_TRACE),
    make_entry(6, 6_000, thread="b", class_name="app.B", account_id=""),
    make_entry(7, 67_000, thread="a", collected_at=timestamp_at(667_000)),
    make_entry(8, 127_001, thread="a", collected_at=timestamp_at(727_002)),
    make_entry(9, None, thread=""),
]
EXPECTED_TIMELINE_RESULTS = {
    "thread_totals": [
        (LOG, "", 1, 0, None, None, None),
        (LOG, "a", 5, 5, timestamp_at(0), timestamp_at(127_001), 127_001),
        (LOG, "b", 3, 3, timestamp_at(1_000), timestamp_at(6_000), 5_000),
    ],
    "thread_bursts": [
        (LOG, "a", 1, timestamp_at(0), timestamp_at(67_000), 67_000, 1, 4, 1, 60_000),
        (LOG, "a", 2, timestamp_at(127_001), timestamp_at(127_001), 0, 8, 1, 0, None),
        (LOG, "b", 1, timestamp_at(1_000), timestamp_at(6_000), 5_000, 2, 3, 0, 5_000),
    ],
    "thread_busy_time": [
        (LOG, "a", 67_000, 60_001, 67 / 72, 1, 1),
        (LOG, "b", 5_000, 0, 5 / 72, 2, 2),
    ],
    "thread_pool_load": [
        ("shop", "a", timestamp_at(0), 67_000, 1, 67_000),
        ("shop", "b", timestamp_at(0), 5_000, 1, 5_000),
    ],
    "peak_concurrency": [(LOG, 2, timestamp_at(1_000), 67_000, 5_000)],
    "process_pauses": [(LOG, timestamp_at(1_000), timestamp_at(6_000), 5_000, 2)],
    "stall_bystanders": [
        (LOG, 2, "b", 5_000, 0, 0, None),
        (LOG, 3, "a", 6_000, 2, 0, 6),
        (LOG, 5, "a", 60_000, 0, 0, None),
        (LOG, 7, "a", 60_001, 0, 0, None),
    ],
    "caller_peak_rates": [("ip", 8, 6, timestamp_at(7_000))],
    "out_of_order_entries": [
        (LOG, 6, timestamp_at(6_000), timestamp_at(7_000), 1_000, False)
    ],
    "account_time": [("acct", 6, 1, 1, 67_000, "app.A", 61_000)],
    "call_site_latency": [
        (*A, 3, 66_000, 22_000, 5_000, 60_000, 60_000, 60_000, 66 / 72),
        (*B, 2, 6_000, 3_000, 0, 6_000, 6_000, 6_000, 6 / 72),
    ],
    "call_site_transitions": [
        (*A, *A, 1, 60_000, 60_000, 1 / 3),
        (*A, *B, 2, 6_000, 5_000, 2 / 3),
        (*B, *A, 1, 6_000, 6_000, 0.5),
        (*B, *B, 1, 0, 0, 0.5),
    ],
    "package_time_tree": [
        ("shop", "app", 1, 5, 72_000, 0),
        ("shop", "app.A", 2, 3, 66_000, 66_000),
        ("shop", "app.B", 2, 2, 6_000, 6_000),
    ],
    "error_precursors": [(*A, 4, 1, 1 / 4, 7 / 8), (*B, 3, 1, 1 / 3, 7 / 6)],
    "repeated_message_runs": [(LOG, 2, 6, "b", "tick", 3, timestamp_at(1_000), 5_000)],
    "exception_root_causes": [
        (
            "shop",
            "a.TopError",
            "b.RootException",
            1,
            1,
            2,
            timestamp_at(7_000),
            timestamp_at(7_000),
        )
    ],
    "hot_stack_frames": [("a.F", 2, 1, 1, 1), ("a.G", 1, 1, 1, 0)],
    "message_field_stats": [("shop", DAY, "ms", 2, 7, 9, 16, 8.0)],
    "delivery_lag": [("shop", DAY, 9, 1, 1, 0, 600_001, 600_001)],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows, with every entry duplicated."""

    def run_query(name, entries=(), **tables):
        duplicated_tables = dict.fromkeys(
            ("log_entries", "lock_entries"), [*entries] * 2
        )
        write_tables(
            tmp_path,
            zone_offsets=[("UTC", 0), ("IST", 330)],
            **duplicated_tables,
            **tables,
        )
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in collect_sorted_rows(QUERIES[name](spark, str(tmp_path)))
        ]

    return run_query


def make_entries(*events: tuple[int, str, str]) -> list[tuple]:
    """Build entries from (ms, thread, message) tuples, using the line number as `class_line`."""
    return [
        make_entry(line, ms, thread=thread, message=message, class_line=str(line))
        for line, (ms, thread, message) in enumerate(events, start=1)
    ]


@pytest.mark.parametrize("name", EXPECTED_TIMELINE_RESULTS)
def test_queries_match_expected_timeline_results(run, name):
    assert run(name, TIMELINE) == EXPECTED_TIMELINE_RESULTS[name]


def test_download_uses_folder_contents_as_of_request_time(run):
    report_files = [
        ("_SUCCESS", 1, ""),
        ("b.CSV", 1, "x"),
        ("b.csv", 2, "é"),
        ("a.csv", 3, None),
    ]
    requests = [(ms, "download", "app", timestamp_at(ms)) for ms in range(4)]
    assert run(
        "answer_download_requests",
        saved_reports=[
            ("app", name, timestamp_at(ms), text) for name, ms, text in report_files
        ],
        file_requests=[
            *requests,
            (4, "download", None, timestamp_at(9)),
            (5, "process", "app", timestamp_at(9)),
        ],
    ) == [
        (0, "no_folder", None, None, None, 0),
        (1, "no_csv", None, None, None, 0),
        (2, "ok", "b.csv", "app.csv", 2, 1),
        (3, "unreadable", "a.csv", None, None, 2),
        (4, "no_folder", None, None, None, 0),
    ]


def test_transition_unseen_in_training_has_higher_surprisal(run):
    entries = [make_entry(2 * day, day * DAY_MS) for day in range(8)]
    entries += [
        make_entry(2 * day + 1, day * DAY_MS + 1, class_name="app.B")
        for day in range(7)
    ]
    scored = run("unusual_bursts", [*entries, make_entry(15, 7 * DAY_MS + 60_000)])
    seen_scores = (1, 0, math.log(2), math.log(2))
    unseen_scores = (1, 1, math.log(4), math.log(4))
    assert [row[3:] for row in scored] == [*[seen_scores] * 6, unseen_scores]


def test_failure_site_sets_require_at_least_five_failures(run):
    bursts = [*["ab!"] * 5, *["c!"] * 4, "a", "a", "c"]
    levels = {"!": "FATAL"}
    entries = [
        make_entry(
            10 * n + offset,
            n * DAY_MS,
            class_name=site,
            log_level=levels.get(site, "INFO"),
        )
        for n, sites in enumerate(bursts)
        for offset, site in enumerate(sites)
    ]
    assert run("failure_site_sets", entries) == [
        ("a:1", 1, 7, 5, 5 / 7, 5 / 7 * 12 / 9),
        ("a:1 | b:1", 2, 5, 5, 1, 12 / 9),
        ("b:1", 1, 5, 5, 1, 12 / 9),
    ]


def test_silent_thread_requires_inactivity_over_three_times_max_gap(run):
    events = [
        (n * 30_000 + offset_ms, thread, "x")
        for offset_ms, thread in enumerate("ab")
        for n in range(6)
    ]
    silent_threads = run("silent_threads", make_entries(*events, (240_001, "c", "x")))
    assert silent_threads == [
        (LOG, "a", 90_001, 30_000, 6, timestamp_at(150_000), "app.A", "6", "x")
    ]


def test_gap_outlier_requires_score_above_ten(run):
    entries = [make_entry(n, ms) for n, ms in enumerate([*range(0, 95, 5), 105, 121])]
    assert run("gap_outliers", entries) == [(LOG, 19, *A, 16, 5, 0, 11)]


def test_error_spike_baseline_is_preceding_24_hours(run):
    hours = [0] * 40 + [24] * 5 + [25] * 5
    entries = [
        make_entry(n, hour * 3_600_000, log_level="ERROR")
        for n, hour in enumerate(hours)
    ]
    spikes = [row[3:] for row in run("error_spikes", entries)]
    assert spikes == [(40, 0, True), (5, 40 / 24, False), (5, 5 / 24, True)]


def test_task_durations_and_critical_paths(run):
    entries = make_entries(
        (0, "a", "begin task=p parent=z"),
        (1, "a", "begin task=p parent=r"),
        (9, "b", "end task=p status=ok"),
        (9, "a", "end task=p status=failed"),
        (5, "a", "begin task=q parent=p"),
        (3, "a", "end task=q status=ok"),
        (7, "a", "begin task=s parent=s"),
    )
    assert run("task_durations", entries) == [
        ("p", 2, timestamp_at(0), timestamp_at(9), "failed", 9, 2),
        ("q", 1, timestamp_at(5), timestamp_at(3), "ok", -2, 1),
        ("s", 1, timestamp_at(7), None, None, None, 1),
    ]
    assert run("task_critical_paths", entries) == [("r", "p", 9, 1, 9)]


def test_lock_order_inversions_count_only_within_acquire_release_pairs(run):
    actions_a = ["x acquired", "z acquired", "y acquired", "z released", "x released"]
    actions_b = [
        "y acquired",
        "x acquired",
        "x acquired",
        "y released",
        "z acquired",
        "x acquired",
    ]
    events = [(0, "a", f"lock {s}") for s in actions_a] + [
        (0, "b", f"lock {s}") for s in actions_b
    ]
    inversions = run("lock_order_inversions", make_entries(*events))
    assert inversions == [("shop", "x", "y", 1, 2, "app.A:3", "app.A:7", 1)]


def test_lock_wait_is_attributed_to_every_overlapping_hold(run):
    entries = make_entries(
        (0, "a", "lock x acquired"),
        (10, "a", "lock x released"),
        (4, "b", "lock x acquired"),
        (DAY_MS, "b", "lock x released"),
        (4, "c", "lock x requested"),
        (12, "c", "lock x refused"),
        (10, "d", "lock x requested"),
        (30, "d", "lock x acquired"),
        (0, "e", "lock x requested"),
        (1, "e", "in between"),
        (9, "e", "lock x acquired"),
    )
    assert run("lock_wait_blame", entries) == [
        ("shop", "x", "app.A", "1", 6, 6, 1, 1, 1),
        ("shop", "x", "app.A", "3", 28, 20, 1, 2, 1),
    ]


def test_fast_clock_has_positive_skew(run):
    entries = [
        make_entry(1, 0, file_name="a.log", collected_at=timestamp_at(50)),
        make_entry(
            1,
            330 * 60_000,
            file_name="a.log.1",
            zone_name="IST",
            collected_at=timestamp_at(20),
        ),
        make_entry(1, 900, file_name="b.log", collected_at=timestamp_at(0)),
        make_entry(1, 0, file_name="c.log", collected_at=timestamp_at(30)),
        make_entry(1, 0, file_name="d.log", zone_name=None),
    ]
    assert run("clock_skew", entries) == [
        ("a.log", 2, 2, 0, 20, 20, 0),
        ("b.log", 1, 1, 1, -900, 20, 920),
        ("c.log", 1, 1, 0, 30, 20, -10),
        ("d.log", 1, 0, 0, None, 20, None),
    ]


def test_parse_quality_counts_each_line_in_one_category(run):
    invalid_header = (
        make_header(None).replace("INFO ", "NOTES").replace("app.A:1", "app.A:x")
    )
    texts = ["banner", make_header(0), "", "é" * 200, "[torn", invalid_header]
    lines = [
        (LOG, line_number, text, timestamp_at(0))
        for line_number, text in enumerate(texts, start=1)
    ]
    assert run(
        "parse_quality",
        log_lines=[*lines, *lines[1:3], ("b.log", 1, "", timestamp_at(0))],
    ) == [
        ("b.log", 1, 0, 0, 0, 1, 0, 0, 0, 0, 0),
        (LOG, 6, 2, 2, 2, 1, 1, 1, 1, 1, 200),
    ]


def test_time_zone_change_does_not_create_gap(run):
    entries = [make_entry(1, 0), make_entry(2, 330 * 60_000 + 7, zone_name="IST")]
    entries += [
        make_entry(3, 3, zone_name="utc"),
        make_entry(4, None),
        make_entry(1, 7, file_name="shop-0.log"),
    ]
    assert run("utc_timeline", [*entries, entries[0]]) == [
        ("shop-0.log", 1, "shop", timestamp_at(7), 2, None),
        (LOG, 1, "shop", timestamp_at(0), 1, 7),
        (LOG, 2, "shop", timestamp_at(7), 3, None),
        (LOG, 3, "shop", None, None, None),
        (LOG, 4, "shop", None, None, None),
    ]


def test_stall_context_uses_first_of_tied_stalls(run):
    entries = [
        make_entry(line, ms)
        for line, ms in enumerate([*range(7), 106, 206, None], start=1)
    ]
    context = run(
        "stall_context", [*entries, entries[6], make_entry(11, 50, thread="other")]
    )
    assert [(offset, line, gap) for _, offset, line, _, _, gap, _, _ in context] == [
        *((offset, 7 + offset, 1) for offset in range(-5, 0)),
        (0, 7, 100),
        (1, 8, 100),
        (2, 9, None),
    ]


def test_task_lineage_allows_unstarted_root_but_not_cycles(run):
    task_specs = [
        "a parent=z",
        "a parent=r",
        "b parent=a",
        "c",
        "s parent=s",
        "t parent=s",
        "u ",
    ]
    assert run(
        "task_lineage",
        make_entries(*((None, "a", f"begin task={spec}") for spec in task_specs)),
    ) == [
        ("a", "r", "r", 1, 2),
        ("b", "a", "r", 2, 2),
        ("c", None, "c", 0, 1),
        ("s", "s", None, None, None),
        ("t", "s", None, None, None),
    ]


def test_lock_hold_spans_last_acquire_to_release_on_same_thread(run):
    entries = make_entries(
        (0, "a", "lock x acquired"),
        (2, "a", "lock x acquired"),
        (3, "b", "lock x released"),
        (4, "a", "lock y acquired"),
        (7, "a", "lock x released"),
        (7, "a", "lock x acquired"),
        (9, "a", "lock x released"),
        (None, "a", "lock y released"),
    )
    assert run("lock_hold_times", entries * 2) == [
        ("shop", "x", 2, 1, 1, 7, 5),
        ("shop", "y", 0, 1, 0, None, None),
    ]


def test_new_messages_require_entries_before_release(run):
    entries = make_entries(
        (1, "a", "old 1"), (11, "a", "old 2"), (10, "a", "new 1"), (None, "a", "x")
    )
    entries.append(make_entry(5, 30, message="new v2\nmore", log_level="FATAL"))
    releases = [(1, "v1", 0), (2, "v2", 10), (3, None, 10), (4, "v4", 20)]
    deployments = [
        (deployment_id, "shop", tag, timestamp_at(ms))
        for deployment_id, tag, ms in releases
    ]
    new_messages = run("new_messages_by_release", entries, deployments=deployments)
    assert new_messages == [("shop", "new <*>", 3, None, timestamp_at(10), 2, 1)]


def test_level_rollup_counts_distinct_threads_and_excludes_idle_time(run):
    entries = [
        make_entry(1, 0),
        make_entry(2, 60_000, log_level="WARN", message="é"),
        make_entry(3, 120_001),
    ]
    assert run(
        "level_rollup", [*entries, *entries, make_entry(4, None, thread="other")]
    ) == [
        (0, None, None, None, 4, 2, 14, 60_000),
        (1, "shop", None, None, 4, 2, 14, 60_000),
        (2, "shop", None, None, 1, 1, 4, 0),
        (2, "shop", DAY, None, 3, 1, 10, 60_000),
        (3, "shop", None, "INFO", 1, 1, 4, 0),
        (3, "shop", DAY, "INFO", 2, 1, 8, 60_000),
        (3, "shop", DAY, "WARN", 1, 1, 2, 0),
    ]


def test_templates_mask_only_words_with_ascii_digits(run):
    messages = ["job a1 done\nat 5", "job 22 done", "job 22 done", "job ٣ done", ""]
    assert run(
        "message_templates", make_entries(*((0, "a", text) for text in messages)) * 2
    ) == [
        ("", 1, 1, 1, 0, "", 2),
        ("job <*> done", 3, 2, 1, 38, "job 22 done", 1),
        ("job ٣ done", 1, 1, 1, 11, "job ٣ done", 3),
    ]


def test_accounts_cluster_by_shared_ip_without_id_collisions(run):
    account_ip_pairs = [
        ("c", "1"),
        ("b", "1"),
        ("b", "2"),
        ("a", "2"),
        ("1", "c"),
        ("d", ""),
        (None, "1"),
    ]
    entries = [
        make_entry(n, None, account_id=account, ip=ip)
        for n, (account, ip) in enumerate(account_ip_pairs)
    ]
    assert run("account_ip_clusters", entries * 2) == [
        ("1", "1", 1, 1, 1),
        *((account, "a", 3, 2, 4) for account in "abc"),
    ]


def test_messages_are_counted_without_normalization(run):
    entries = make_entries(
        *((None, "a", text) for text in ["x ", "x", "X", "x", "", "x\ny"])
    )
    assert run("message_counts", entries * 2) == [
        (LOG, "", 1, 5),
        (LOG, "X", 1, 3),
        (LOG, "x", 2, 2),
        (LOG, "x\ny", 1, 6),
        (LOG, "x ", 1, 1),
    ]


def test_preview_computes_next_time_before_limit(run):
    preview_rows = run(
        "preview_entries", [make_entry(line, line) for line in range(1, 23)] * 2
    )
    assert preview_rows == [
        (LOG, n, "main", "INFO", "tick", timestamp_at(n), timestamp_at(n + 1))
        for n in range(1, 21)
    ]


def test_search_context_is_selected_by_line_number(run):
    texts = {
        1: "pooldrained",
        4: make_header(0, thread="w"),
        5: "far",
        7: "near",
        9: "a PoolDrained b",
    }
    texts |= {10: "POOLDRAINED", 13: "pool drained"}
    lines = [
        (LOG, line_number, text, timestamp_at(0)) for line_number, text in texts.items()
    ]
    assert run("search_log_lines", log_lines=lines * 2) == [
        (LOG, 1, texts[1], True, None, None),
        (LOG, 7, texts[7], False, 4, "w"),
        (LOG, 9, texts[9], True, 4, "w"),
        (LOG, 10, texts[10], True, 4, "w"),
    ]


def test_filtering_report_view_preserves_gaps(run):
    events = [
        (0, "WARN"),
        (999, "INFO"),
        (2_000, "FATAL"),
        (3_000, "error"),
        (9_000, "ERROR"),
    ]
    entries = [
        make_entry(ms, ms, log_level=level, account_id=None) for ms, level in events
    ]
    stalled_rows = run("query_report_view", entries * 2)
    assert stalled_rows == [
        (
            LOG,
            2_000,
            1_000,
            format_log_timestamp(2_000),
            "main",
            None,
            "FATAL",
            *A,
            "tick",
        )
    ]


def test_regression_requires_five_gaps_and_median_more_than_doubled(run):
    gaps_by_release = [[10] * 5, [20] * 5, [41] * 5, [90, 90, 99, 99]]
    entries = [
        make_entry(10 * day + offset, day * DAY_MS + sum(gaps[:offset]))
        for day, gaps in enumerate(gaps_by_release)
        for offset in range(len(gaps) + 1)
    ]
    deployments = [(day, "shop", "v", timestamp_at(day * DAY_MS)) for day in range(4)]
    assert run("release_regressions", entries, deployments=deployments) == [
        (1, *A, "shop", "v", 5, 5, 10, 20, False),
        (2, *A, "shop", "v", 5, 5, 20, 41, True),
        (3, *A, "shop", "v", 5, 4, 41, 90, False),
    ]
