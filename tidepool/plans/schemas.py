"""Declared schemas of the input tables, so reads never infer types."""

PICKUPS = "pickup_id bigint, pickup_time string, lat double, lon double, base string"
COUNTRY_STATS = "country string, continent string, year int, pop bigint, gdp_per_cap double, life_exp double"
FEEDBACK = "email string, feedback string, datetime string"
APP_REGISTRY = (
    "app_id bigint, owner_email string, app_name string, is_private boolean, public_url string, created_at timestamp"
)
WAREHOUSES = "warehouse_id bigint, name string, hostname string, http_path string, serverless boolean"
NAME_GLOBS = "pattern_id int, glob string, ignore_case boolean, serverless_only boolean"
BOOK_TEXTS = "doc_id bigint, title string, source string, lang string, text string"
QUESTIONS = "question_id bigint, asked_by string, question string, asked_at timestamp"
CHAT_TURNS = "conv_id bigint, turn int, role string, content string, sent_at timestamp"
APP_LOGS = "run_id bigint, line_no bigint, app_id bigint, source string, received_at timestamp, line string"

BY_NAME = {
    "pickups": PICKUPS,
    "country_stats": COUNTRY_STATS,
    "feedback": FEEDBACK,
    "app_registry": APP_REGISTRY,
    "warehouses": WAREHOUSES,
    "name_globs": NAME_GLOBS,
    "book_texts": BOOK_TEXTS,
    "questions": QUESTIONS,
    "chat_turns": CHAT_TURNS,
    "app_logs": APP_LOGS,
}


# Session setting: partitions over which every input table is dealt after its scan; unset, tables stay as scanned.
# For small inputs in one file, which a single task would scan and process alone.
INPUT_PARTITIONS = "spark.tidepool.inputPartitions"


def load(spark, root: str, name: str):
    """Read input table ``name`` from ``root`` with its declared schema."""
    from tidepool.sources.tables import read_parquet_table

    df = read_parquet_table(spark, root, name, BY_NAME.get(name))
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
