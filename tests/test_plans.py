"""Test the physical plan properties that determine whether queries scale."""

import re
from types import SimpleNamespace

import pytest

from logscope import workspace
from logscope.catalog import QUERIES

# Maximum number of table scans for each query that runs as a single plan.
EXPECTED_SCAN_COUNTS = {
    "slowest_thread": 1,
    "thread_gaps": 1,
    "longest_stall": 1,
    "most_frequent_message": 1,
    "thread_bursts": 1,
    "process_pauses": 1,
    "peak_concurrency": 1,
    "repeated_message_runs": 1,
    "missing_line_ranges": 1,
    "assemble_entries": 3,
    "stitch_rotated_logs": 3,
    "summarize": 4,
}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("name", EXPECTED_SCAN_COUNTS)
def test_plan_avoids_unscalable_operators_and_redundant_scans(
    spark, sample_tables, name
):
    plan = get_final_plan(QUERIES[name](spark, sample_tables))
    assert not re.search("Python|Pandas|SinglePartition|Cartesian|NestedLoop", plan)
    assert plan.count("FileScan") <= EXPECTED_SCAN_COUNTS[name]


def test_thread_gaps_prunes_message_column(spark, sample_tables):
    plan = get_final_plan(QUERIES["thread_gaps"](spark, sample_tables))
    assert re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", plan)) == [
        "file_name,line_number,ts_text,thread"
    ]


def test_uploads_are_scanned_and_exploded_once(spark, sample_tables):
    plan = get_final_plan(QUERIES["answer_process_requests"](spark, sample_tables))
    assert len(re.findall(r"FileScan parquet \[[^]]*file_text", plan)) == 1
    assert plan.count("Generate posexplode") == 1


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, applicationId="7", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_intermediate_tables_use_shared_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert workspace.new_shared_path(cluster_session, "gaps").startswith(
        "hdfs:///scratch/logscope-7/gaps-"
    )


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_fake_session("yarn", {}))
