"""Folders of text files: whole documents, or lines numbered by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, path: str, id_pattern: str = r"^(\d+)\.[^.]*$") -> DataFrame:
    """One row per file: ``(doc_id, path, text)`` with the full text kept.

    Files are read whole as bytes and decoded as UTF-8, so every character
    (carriage returns, byte-order marks, trailing white space) is kept and
    an empty file gives an empty string. ``doc_id`` is the number in the
    file name (``id_pattern``'s first group), null when the name has none.
    """
    raw = spark.read.format("binaryFile").load(path).select("path", "content")
    empty = _empty_files(spark, path)
    if empty:
        # Spark's file scan makes no split for a zero-length file, so these
        # come from the listing (names only, never data)
        raw = raw.unionByName(spark.createDataFrame([(p, bytearray()) for p in empty], "path string, content binary"))
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    doc_id = F.regexp_extract(name, id_pattern, 1)
    return raw.select(
        F.when(doc_id != "", doc_id.cast("bigint")).alias("doc_id"),
        F.col("path"),
        F.decode(F.col("content"), "UTF-8").alias("text"),
    )


def files_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when a file under ``path`` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("digest")
    ).first()
    return f"{row.n} {row.digest}"


def read_line_files(spark: SparkSession, path: str, id_pattern: str = r"^(\d+)\.[^.]*$",
                    id_col: str = "run_id") -> DataFrame:
    """One row per line of every file: ``(id_col, line_no, line)``, ``line_no`` from 1.

    Files are read in blocks, in parallel, with only the line feed as the
    line end, so carriage returns and other white space stay in the text.
    A line's number is its block's offset plus its position in the block:

    * inside a block, rows keep file order and ``monotonically_increasing_id``
      is consecutive, so position = id - the block's first id;
    * a block's offset is the line count of the file's earlier blocks, a
      running sum over the small per-block table.

    No task ever holds a whole file, and the numbering does not depend on
    how files are split.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    file_id = F.regexp_extract("_name", id_pattern, 1)
    return lines.join(blocks, ["_file", "_block"]).select(
        F.when(file_id != "", file_id.cast("bigint")).alias(id_col),
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def stream_parquet(spark: SparkSession, path: str, schema, max_bytes_per_trigger: int = 4 << 30) -> DataFrame:
    """A file stream over a Parquet folder, or over a single Parquet file.

    The schema is declared, as streams require. ``max_bytes_per_trigger``
    bounds the input of each micro-batch, which has one file at least.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    clean = path.rstrip("/")
    if _is_file(spark, clean) and "/" in clean:
        parent, name = clean.rsplit("/", 1)
        # a one-file glob keeps the parent as the base path of the stream
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(clean)


def _empty_files(spark: SparkSession, path: str) -> list[str]:
    """Zero-length files directly under ``path`` (hidden and underscore names skipped, as Spark does)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and status.getLen() == 0 and not name.startswith((".", "_")):
            out.append(status.getPath().toString())
    return out


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
