import pytest

from tidepool.plans import feedback as P
from tests.oracle import assert_same
from tidepool.operators.explore import parse_timestamp


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feedback_by_day_matches_sql(spark, data_root, which):
    root = f"{data_root}/{which}"
    assert_same(P.feedback_by_day(spark, root), root, P.FEEDBACK_BY_DAY_SQL)


def test_year_first_times(spark):
    good = ["2026-01-02", " 2026/01/02\t", "2026-01-02 03:04", "2026/01/02T03:04:05Z", "2026-01-02T03:04Z"]
    bad = [None, "", "2026-1-2", "2026-01/02", "2026-02-30", "2026-01-02 24:00", "2026-01-02Z", "2026-01-02 03:04:60", "2026-01-02 03", "x2026-01-02"]
    rows = parse_timestamp(spark.createDataFrame([(t,) for t in good + bad], "t string"), "t", layout="iso").collect()
    assert [str(r.t)[:10] for r in rows[: len(good)]] == ["2026-01-02"] * len(good)
    assert all(r.t is None for r in rows[len(good) :])
