"""Detect anomalous activity bursts using a Markov chain of call site transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ln, timestamp_millis, zeroifnull

from logscope.analyses.call_sites import FROM_SITE, TO_SITE, call_site_steps
from logscope.functions.times import IDLE_MS
from logscope.models.holdout import on_latest_days
from logscope.operators.counting import sum_where
from logscope.operators.joins import lookup_join
from logscope.operators.sessions import burst_period, sessionize_spans
from logscope.sources.tables import THREAD_KEY
from logscope.workspace import materialize


def unusual_bursts(entries: DataFrame, test_days: int = 7) -> DataFrame:
    """Score bursts starting in the last `test_days` with a Markov chain fit on all earlier bursts.

    A *step* is a transition between the call sites of consecutive entries. Its probability is its
    share of the training transitions from the source site, with add-one smoothing over all known
    sites plus one unknown site. Its *surprise* is the negative log probability.
    """
    transition_key = [*FROM_SITE, *TO_SITE]
    transitions = materialize(
        call_site_steps(entries)
        .groupBy(*THREAD_KEY, burst_period(), *transition_key)
        .agg(
            count("*").alias("steps"),
            F.min("time_ms").alias("first_ms"),
            F.max("next_ms").alias("last_ms"),
        ),
        "steps",
    )
    spans = transitions.groupBy(*THREAD_KEY, "period").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
    )
    bursts = sessionize_spans(spans, THREAD_KEY, ["period"], IDLE_MS)
    bursts = materialize(
        bursts.select(*THREAD_KEY, "period", "session_start_ms"), "bursts"
    )
    is_test = on_latest_days(bursts, "session_start_ms", test_days)
    train_df, test_df = (
        transitions.join(bursts.filter(condition), [*THREAD_KEY, "period"])
        for condition in (~is_test, is_test)
    )

    transition_counts = materialize(
        train_df.groupBy(*transition_key).agg(F.sum("steps").alias("seen")), "chain"
    )
    outgoing_counts = transition_counts.groupBy(*FROM_SITE).agg(
        F.sum("seen").alias("leaving")
    )
    num_known_sites = (
        transition_counts.select(*FROM_SITE)
        .union(transition_counts.select(*TO_SITE))
        .distinct()
        .count()
    )
    surprise = ln(
        (zeroifnull("leaving") + num_known_sites + 1) / (zeroifnull("seen") + 1)
    )
    return (
        lookup_join(test_df, transition_counts, transition_key, "left")
        .transform(lookup_join, outgoing_counts, FROM_SITE, "left")
        .groupBy(*THREAD_KEY, timestamp_millis("session_start_ms").alias("started_at"))
        .agg(
            F.sum("steps").alias("step_count"),
            sum_where(col("seen").isNull(), "steps").alias("unseen_steps"),
            (F.sum(surprise * col("steps")) / F.sum("steps")).alias("mean_surprise"),
            F.max(surprise).alias("max_surprise"),
        )
    )
