"""Plan shapes: row-wise jobs stay on the JVM, top-k uses a window group
limit, the vector search joins packed blocks and shuffles hits alone, and
scans read only the columns they need."""

import re

import pytest
from tidepool.plans import logs as LP
from tidepool.plans import pickups as P
from tidepool.plans import retrieval as R


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


@pytest.mark.parametrize(
    "job",
    [P.pickups_by_hour, P.cross_filter_pickups, P.lasso_linked_histograms, LP.parse_logs, LP.run_outcomes,
     LP.log_level_counts],
)
def test_row_work_stays_on_the_jvm(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(P.pickups_by_hour(spark, sf001))
    assert "ReadSchema: struct<pickup_time:string>" in text or "struct<pickup_time:string>" in text


def test_topk_uses_window_group_limit(spark, sf001, tmp_path):
    text = plan(R.bm25_topk_job(spark, sf001, index_dir=str(tmp_path / "idx")))
    assert "WindowGroupLimit" in text


def test_vector_search_joins_packed_blocks_and_shuffles_hits_alone(spark, sf001, tmp_path):
    text = plan(R.vector_topk_job(spark, sf001, index_dir=str(tmp_path / "idx")))
    hits, blocks = text.split("MapInPandas score", 1)
    assert hits.count("Exchange hashpartitioning(query_id") == 1
    assert hits.rindex("WindowGroupLimit") > hits.index("Exchange hashpartitioning")  # cut to k before the shuffle
    assert blocks.count("MapInPandas pack") == 2 and "hashpartitioning" not in blocks


@pytest.mark.parametrize("job", [LP.log_level_counts, LP.app_error_counts, LP.run_time_span])
def test_log_counts_do_not_shuffle_raw_lines(spark, sf001, job):
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan(job(spark, sf001)))
    assert any("line_no#" in k for k in keys) and not any(re.search(r"\b(line|raw)#", k) for k in keys)


def test_histogram_counts_are_broadcast(spark, sf001):
    text = plan(P.lat_histogram(spark, sf001))
    assert "BroadcastHashJoin" in text and "CartesianProduct" not in text
