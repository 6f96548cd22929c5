import os

from tidepool.sources.files import read_corpus, read_line_files
from tidepool.sources.tables import ensure_table, snapshot_table, append_stamped


def test_read_corpus_keeps_every_character(spark, scratch):
    texts = {1: "", 2: "﻿Head\r\n\r\nbody  \n", 3: "one line"}
    for doc_id, text in texts.items():
        with open(os.path.join(scratch, f"{doc_id}.txt"), "wb") as fh:
            fh.write(text.encode("utf-8"))
    got = {r.doc_id: r.text for r in read_corpus(spark, scratch).collect()}
    assert got == texts


def test_line_numbers_do_not_depend_on_splits(spark, scratch):
    lines = [f"line {i}" + (" \r" if i % 7 == 0 else "") for i in range(3000)] + ["", "  last"]
    with open(os.path.join(scratch, "42.log"), "wb") as fh:
        fh.write(("\n".join(lines) + "\n").encode("utf-8"))
    with open(os.path.join(scratch, "7.log"), "wb") as fh:
        fh.write(b"a\nb\n")
    want = {(42, i + 1, t) for i, t in enumerate(lines)} | {(7, 1, "a"), (7, 2, "b")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        small = {tuple(r) for r in read_line_files(spark, scratch).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert small == want
    assert {tuple(r) for r in read_line_files(spark, scratch).collect()} == want


def test_tables_create_append_and_snapshot(spark):
    spark.sql("DROP TABLE IF EXISTS src_rows_test")
    ensure_table(spark, "src_rows_test", "email string, feedback string, datetime string")
    ensure_table(spark, "src_rows_test", "email string, feedback string, datetime string")
    batch = spark.createDataFrame([("a@x", "hi", "old"), (None, None, None)], "email string, feedback string, datetime string")
    out = append_stamped(batch.select("email", "feedback"), "src_rows_test", "datetime", "2026-10-20 12:00:00")
    assert sorted(out.collect(), key=str) == sorted(
        [("a@x", "hi", "2026-10-20 12:00:00"), (None, None, "2026-10-20 12:00:00")], key=str
    )
    snap = snapshot_table(spark.range(500).withColumnRenamed("id", "k"), "snap_rows_test", limit=10, order_by="k")
    assert [r.k for r in snap.orderBy("k").collect()] == list(range(10))
