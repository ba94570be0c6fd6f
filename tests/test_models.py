"""Test model accuracy on held-out data and detection of known patterns in synthetic data."""

import itertools
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logscope.models import (
    alert_triage,
    incidents,
    queries,
    stall_risk,
    templates,
    thread_clusters,
    volume_forecast,
)
from logscope.models.classifier import fit_classifier
from logscope.sources.tables import LINE_KEY, read_entries, read_table
from tests.builders import timestamp_at, make_entry, collect_sorted_rows, table
from tests.compare import fetch_sql_rows

HOUR_MS = 3_600_000


def test_stall_risk_beats_constant_baseline_on_holdout_week(
    spark, large_tables, tmp_path
):
    entries_df = read_entries(spark, large_tables)
    scored_df, error = stall_risk.train_stall_risk(entries_df, str(tmp_path))
    examples = fetch_sql_rows(
        large_tables,
        """
        -- uses: archived_entries AS entries, gaps
        SELECT file_name, line_number, working_ms >= 1000,
            dense_rank() OVER (ORDER BY entry_time::DATE DESC) <= 7
        FROM gaps WHERE working_ms IS NOT NULL ORDER BY 1, 2
        """,
    )
    actual = collect_sorted_rows(scored_df)
    assert [row[:3] for row in actual] == [row[:3] for row in examples if row[3]]

    stalled, predicted = np.array([row[2:] for row in actual], dtype=float).T
    base_rate = np.mean([row[2] for row in examples if not row[3]])
    assert error.model == pytest.approx(np.mean((stalled - predicted) ** 2))
    assert error.baseline == pytest.approx(np.mean((stalled - base_rate) ** 2))
    assert error.model < 0.95 * error.baseline
    assert (
        json.loads((tmp_path / "held_out_error.json").read_text())["model"]
        == error.model
    )

    rescored_df = stall_risk.score_stall_risk(
        entries_df.join(scored_df, LINE_KEY, "semi"), str(tmp_path)
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        scored_df.drop("stalled")
    )


def test_triage_meets_auc_threshold_on_test_set(spark, large_tables, tmp_path):
    entries_df, labels_df = (
        read_table(spark, large_tables, t) for t in ("log_entries", "entry_labels")
    )
    scored_df = alert_triage.train_alert_triage(entries_df, labels_df, str(tmp_path))
    test_rows = collect_sorted_rows(
        scored_df.filter("data_set = 'test'"), "actionable", "score"
    )
    positive_scores, negative_scores = (
        np.array([s for label, s in test_rows if label is v]) for v in (True, False)
    )
    area_under_curve = np.mean(
        np.sign(positive_scores[:, None] - negative_scores) / 2 + 0.5
    )
    assert area_under_curve >= 0.7
    assert collect_sorted_rows(
        alert_triage.score_alerts(entries_df, str(tmp_path))
    ) == collect_sorted_rows(scored_df, *LINE_KEY, "score")


def test_triage_uses_latest_label_per_alert(spark, odd_tables):
    expected = fetch_sql_rows(
        odd_tables,
        """
        SELECT file_name, line_number,
            arg_max(actionable, (labeled_at, label_id)) AS verdict,
            CASE WHEN verdict IS NULL THEN 'unlabeled' WHEN line_number % 5 = 0 THEN 'test'
                ELSE 'train' END
        FROM log_entries LEFT JOIN entry_labels USING (file_name, line_number)
        WHERE log_level IN ('WARN', 'ERROR', 'FATAL') GROUP BY 1, 2 ORDER BY 1, 2
        """,
    )
    scored_df = queries.alert_triage_model(spark, odd_tables).filter(
        "score BETWEEN 0 AND 1"
    )
    assert (
        collect_sorted_rows(scored_df, *LINE_KEY, "actionable", "data_set") == expected
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_thread_clusters_are_compact_and_features_match_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = fetch_sql_rows(
        tables_dir,
        """
        -- uses: archived_entries AS entries, gaps
        SELECT file_name, thread, ln(count(*)), ln(1 + quantile_disc(time_diff_ms, 0.5)),
            avg(is_error::INT)
        FROM gaps GROUP BY 1, 2 HAVING count(time_diff_ms) >= 5 ORDER BY 1, 2
        """,
    )
    result = collect_sorted_rows(queries.thread_behavior_clusters(spark, tables_dir))
    assert [row[:2] for row in result] == [row[:2] for row in expected]
    features = np.array([row[2:5] for row in result])
    cluster_ids = np.array([row[5] for row in result])
    np.testing.assert_allclose(features, [row[2:] for row in expected])

    assert set(cluster_ids) == set(range(5))
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            scaled_features[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(5)
        ]
    )
    nearest = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == cluster_ids) >= 0.95
    assert ((scaled_features - centroids[cluster_ids]) ** 2).sum() <= (
        scaled_features**2
    ).sum() / 2


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    hourly_rows = fetch_sql_rows(
        tables_dir,
        """
        -- uses: archived_entries AS entries, timed
        SELECT service, epoch_ms(collected_at) // 3600000, count(*) FROM timed GROUP BY ALL
        """,
    )
    counts = {(service, hour): count for service, hour, count in hourly_rows}
    start_hour = max(hour for _, hour in counts) // 24 * 24 - 6 * 24
    result = collect_sorted_rows(queries.log_volume_forecast(spark, tables_dir))
    assert [(row[0], row[1].timestamp() / 3600, *row[2:4]) for row in result] == [
        (
            service,
            hour,
            counts.get((service, hour), 0),
            counts.get((service, hour - 168), 0),
        )
        for service in sorted(
            {service for service, hour in counts if hour < start_hour}
        )
        for hour in range(start_hour, start_hour + 168)
    ]
    actual, naive, forecast = np.array([row[2:] for row in result]).T
    assert forecast.min() >= 0
    assert ((forecast - actual) ** 2).sum() < ((naive - actual) ** 2).sum()
    assert naive.sum() / 2 <= forecast.sum() <= naive.sum() * 2


def test_forecast_captures_weekly_seasonality_and_dampens_one_off_spikes(spark):
    def make_hourly_counts(service, peak_hours):
        return [
            (service, hour * HOUR_MS, 1_000 if hour in peak_hours else 10)
            for hour in range(4 * 168)
        ]

    history = make_hourly_counts("weekly", {30, 198, 366}) + make_hourly_counts(
        "storm", {366, 540}
    )
    history_df = table(spark, history, "service string, hour bigint, entries bigint")
    forecast_df = volume_forecast.forecast_week(history_df, 3 * 168 * HOUR_MS)
    peaks = dict(
        collect_sorted_rows(
            forecast_df.groupBy("service").agg(F.max("forecast_entries").alias("peak"))
        )
    )
    assert peaks["weekly"] == pytest.approx(1_000, rel=0.05)
    assert peaks["storm"] < 300


def test_templates_parameterize_both_words_and_numbers(spark):
    rng = random.Random(11)
    words = ["ash", "birch", "cedar", "elm", "fir", "größe", "oak", "pine"]
    site_by_template = {
        "user <*> logged in from <*>": "1",
        "cache hit for key <*>": "2",
        "cache miss for key <*>": "2",
        "sent <*> rows, status=<*>": "3",
        "starting up": "4",
        "shutting down": "4",
        "all good": "4",
        "": "4",
    }
    expected_templates = rng.choices(list(site_by_template), k=600)
    entries = []
    for line_number, template in enumerate(expected_templates):
        message_format = template.replace("<*> rows", f"{line_number} rows").replace(
            "<*>", "{}"
        )
        message = message_format.format(*rng.choices(words, k=2))
        entries.append(
            make_entry(
                line_number, 0, class_line=site_by_template[template], message=message
            )
        )
    entries.append(
        make_entry(
            600, 0, class_line="quiet", message="cache hit for key yew\n\tat a.B()"
        )
    )

    entries_df = table(spark, entries, "log_entries")
    assigned_df = templates.assign_templates(
        entries_df, templates.learn_templates(entries_df)
    )
    assert collect_sorted_rows(assigned_df, "line_number", "template") == [
        *enumerate([*expected_templates, "cache hit for key <*>\n\tat a.B()"])
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_template_and_parameters_reconstruct_message(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    reconstructed = []
    for *key, _, template, _, parameters in collect_sorted_rows(
        queries.learn_message_templates(spark, tables_dir)
    ):
        segments = zip(
            template.split("<*>"), [*json.loads(parameters), ""], strict=True
        )
        reconstructed.append(
            (*key, "".join(constant + value for constant, value in segments))
        )
    messages_sql = (
        "SELECT DISTINCT file_name, line_number, message FROM log_entries ORDER BY 1, 2"
    )
    assert reconstructed == fetch_sql_rows(tables_dir, messages_sql)


def test_cascading_incident_is_attributed_to_bad_release(spark):
    rng = random.Random(13)
    outage_start_ms = 30 * HOUR_MS

    def generate_service_entries(service, failure_start_ms, zone="UTC", offset_ms=0):
        for line_number, ms in enumerate(range(0, 48 * HOUR_MS, 2 * 60_000)):
            is_failing = (
                failure_start_ms <= ms < outage_start_ms + 2 * HOUR_MS
                and rng.random() < 0.7
            )
            yield make_entry(
                line_number,
                ms + offset_ms,
                file_name=f"{service}-1.log",
                zone_name=zone,
                log_level="ERROR" if is_failing or rng.random() < 0.01 else "INFO",
                class_name=f"{service}.{'Pool' if is_failing else 'Main'}",
            )

    entries = [
        *generate_service_entries("db", outage_start_ms, "IST", offset_ms=330 * 60_000),
        *generate_service_entries("web", outage_start_ms + HOUR_MS // 2),
        *generate_service_entries("calm", math.inf),
    ]
    deployments = [
        (1, "db", "old", timestamp_at(0)),
        (2, "db", "bad", timestamp_at(outage_start_ms - 60_000)),
        (3, "web", "ok", timestamp_at(0)),
    ]
    suspects_df = incidents.incident_root_causes(
        table(spark, entries * 2, "log_entries"),
        table(spark, deployments, "deployments"),
        table(spark, [("UTC", 0), ("IST", 330)], "zone_offsets"),
    )
    assert set(collect_sorted_rows(suspects_df, "started_at", "ended_at")) == {
        (timestamp_at(outage_start_ms), timestamp_at(outage_start_ms + 2 * HOUR_MS))
    }
    assert set(collect_sorted_rows(suspects_df, "service")) == {("db",), ("web",)}
    top_suspects_df = suspects_df.filter("suspect_rank = 1")
    assert collect_sorted_rows(
        top_suspects_df, "suspect_kind", "service", "release_tag", "class_name"
    ) == [
        ("call_site", "db", None, "db.Pool"),
        ("release", "db", "bad", None),
        ("service", "db", None, None),
    ]


def find_outage_suspects(spark, outage_minutes, deployments, sites=1):
    """Rank root causes in a two-day, single-service log with `outage_minutes` of errors from hour 30."""
    entries = [
        (
            make_entry(n, n * 60_000, log_level="ERROR", class_line=f"e{n % sites}")
            if 0 <= n - 30 * 60 < outage_minutes
            else make_entry(n, n * 60_000)
        )
        for n in range(48 * 60)
    ]
    return incidents.incident_root_causes(
        table(spark, entries, "log_entries"),
        table(spark, deployments, "deployments"),
        table(spark, [("UTC", 0)], "zone_offsets"),
    )


def test_bad_release_ranks_above_its_fix(spark):
    deploy_times = {
        "old": 0,
        "bad": 30 * HOUR_MS - 60_000,
        "fix": 30 * HOUR_MS + 20 * 60_000,
    }
    deployments = [
        (n, "shop", tag, timestamp_at(ms))
        for n, (tag, ms) in enumerate(deploy_times.items())
    ]
    releases_df = find_outage_suspects(spark, 20, deployments).filter(
        "suspect_kind = 'release'"
    )
    ranking = collect_sorted_rows(releases_df, "suspect_rank", "release_tag", "score")
    assert ranking == [(1, "bad", pytest.approx(1, abs=0.01)), (2, "fix", 0)]


def test_all_suspects_are_ranked_without_deployments(spark):
    ranks = collect_sorted_rows(
        find_outage_suspects(spark, 24, [], sites=8), "suspect_kind", "suspect_rank"
    )
    assert ranks == [*(("call_site", rank) for rank in range(1, 9)), ("service", 1)]


def test_error_free_log_has_no_incidents(spark):
    assert find_outage_suspects(spark, 0, []).isEmpty()


def test_forecast_uses_full_history(spark):
    history = [
        ("a", hour * HOUR_MS, 10**6 if hour < 168 else 10) for hour in range(20 * 168)
    ]
    history_df = table(spark, history, "service string, hour bigint, entries bigint")
    forecast = volume_forecast.forecast_week(history_df, 20 * 168 * HOUR_MS).first()[
        "forecast_entries"
    ]
    assert forecast == pytest.approx(10 + (10**6 - 10) / (2**20 - 1))


def test_classifier_trains_until_convergence(spark):
    rng = random.Random(5)
    features = [
        [f"{prefix}{int(rng.paretovariate(0.5))}" for prefix in "abc"]
        for _ in range(3_000)
    ]
    examples = [(tokens, rng.random() < len(tokens[0]) / 6) for tokens in features]
    model = fit_classifier(
        table(spark, examples, "features array<string>, y boolean"), "y", 0.01
    )
    losses = model.stages[-1].summary.objectiveHistory
    assert len(losses) > 41 and losses[-1] == pytest.approx(losses[-3], rel=1e-6)


def test_thread_clustering_warns_on_empty_clusters(spark):
    entries = [make_entry(n, n * 10 ** (n % 2), thread=f"t{n % 2}") for n in range(20)]
    with pytest.warns(thread_clusters.LooseClustersWarning, match="2 of 5"):
        clustered_df = thread_clusters.thread_behavior_clusters(
            table(spark, entries, "log_entries")
        )
    assert collect_sorted_rows(clustered_df, "cluster_id") == [(0,), (1,)]


def test_templates_are_learned_across_call_sites_and_continuation_lines(
    spark, large_tables
):
    templates_df = templates.learn_templates(read_entries(spark, large_tables))
    actual = {template for (template,) in collect_sorted_rows(templates_df, "template")}
    expected = {
        " sent to topic ": {"<*> sent to topic <*>"},
        "cache miss for ": {"cache miss for <*> key <*>"},
        " accepted - next": {"<*> accepted - next: <*>"},
        "lock <*> ": {"lock <*> acquired", "lock <*> released"},
        "pick * from": {"  pick * from <*>"},
    }
    assert {
        substring: {template for template in actual if substring in template}
        for substring in expected
    } == expected


def test_rare_messages_reuse_any_of_many_patterns_from_other_call_sites(spark):
    def make_message(name, positions, word):
        return " ".join(
            [name, name, *(word if i in positions else name for i in range(10))]
        )

    patterns = enumerate(itertools.combinations(range(10), 2))
    positions_by_class = {"k" * (index + 1): positions for index, positions in patterns}
    site_by_word = {"ash": "loud", "elm": "loud", "fir": "loud", "yew": "quiet"}
    entries = [
        make_entry(
            0,
            0,
            class_name=name,
            class_line=site,
            message=make_message(name, positions, word),
        )
        for name, positions in positions_by_class.items()
        for word, site in site_by_word.items()
    ]
    templates_df = templates.learn_templates(table(spark, entries, "log_entries"))
    assert set(collect_sorted_rows(templates_df, "template")) == {
        (make_message(*item, "<*>"),) for item in positions_by_class.items()
    }
