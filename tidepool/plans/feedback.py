"""Feedback table jobs: create-if-missing and stamped appends, CSV export, counts by day and by app owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import word_slug
from tidepool.operators.explore import parse_timestamp
from tidepool.operators.inference import classify_text
from tidepool.plans.schemas import FEEDBACK, load
from tidepool.session import fresh_name, job_dir
from tidepool.sources.csv import export_csv, read_csv
from tidepool.sources.tables import append_stamped, ensure_table

SUBMITTED_AT = "2026-10-20 12:00:00"


def record_feedback(spark: SparkSession, root: str, table: str | None = None, now: str | None = SUBMITTED_AT) -> DataFrame:
    """Create the feedback table if missing, append the submissions stamped with ``now``, return all its rows.

    Without ``table`` a new table is used, so the result starts from no table.
    """
    name = table or fresh_name("feedback_log")
    ensure_table(spark, name, FEEDBACK)
    submissions = load(spark, root, "feedback").select("email", "feedback")
    return append_stamped(submissions, name, "datetime", now)


def export_feedback_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the feedback table as CSV with a header and read it back as strings."""
    path = out_dir or job_dir(spark, "feedback_csv", fresh=True)
    export_csv(load(spark, root, "feedback"), path)
    return read_csv(spark, path, FEEDBACK)


def feedback_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Feedback rows and distinct authors per day; times in no known layout count under a null day."""
    rows = parse_timestamp(load(spark, root, "feedback"), "datetime", layout="iso")
    return rows.groupBy(F.col("datetime").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_feedback"), F.count_distinct("email").alias("n_authors")
    )


def feedback_by_owner(spark: SparkSession, root: str, load_model) -> DataFrame:
    """Feedback written by app owners, counted per owner slug and sentiment label.

    An author is an owner if the slugs of their addresses are equal. Only
    owners' feedback goes to the model.
    """
    owners = load(spark, root, "app_registry").select(word_slug("owner_email").alias("slug"))
    written = load(spark, root, "feedback").select(word_slug("email").alias("slug"), "feedback")
    labelled = classify_text(written.join(owners, "slug", "left_semi"), "feedback", load_model, out="label")
    return labelled.groupBy("slug", "label").agg(F.count(F.lit(1)).alias("n_feedback"))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL, over views named like the tables; the tests compare.

RECORD_FEEDBACK_SQL = "SELECT email, feedback, '2026-10-20 12:00:00' AS datetime FROM feedback"

EXPORT_FEEDBACK_CSV_SQL = "SELECT nullif(email, '') AS email, nullif(feedback, '') AS feedback, nullif(datetime, '') AS datetime FROM feedback"

FEEDBACK_BY_DAY_SQL = """
WITH t AS (SELECT email, regexp_replace(datetime, '^\\s+|\\s+$', '', 'g') AS s FROM feedback)
SELECT CASE WHEN regexp_full_match(s, '(\\d{4}-\\d{2}-\\d{2}|\\d{4}/\\d{2}/\\d{2})([ T]([01]\\d|2[0-3]):[0-5]\\d(:[0-5]\\d)?Z?)?')
    THEN TRY_CAST(replace(substr(s, 1, 10), '/', '-') AS DATE) END AS day,
  count(*) AS n_feedback, count(DISTINCT email) AS n_authors
FROM t GROUP BY 1
"""
