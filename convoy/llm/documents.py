"""Helpers to carry documents through shuffles."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoy.session import checkpoint_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BATCH_SIZE = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000


def in_small_batches(docs: DataFrame, rows: int = BATCH_ROWS) -> DataFrame:
    """Hand at most ``rows`` texts at once to Python workers, which bounds their memory where texts are long.

    Sets Spark's batch size for the session; a smaller one that is set already stays.
    """
    conf = docs.sparkSession.conf
    conf.set(BATCH_SIZE, str(min(rows, int(conf.get(BATCH_SIZE)) or rows)))
    return docs


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a Parquet table in the checkpoint folder, and read it from there.

    The shuffle files behind it are removed at once, so that a job of many
    steps doesn't gather those of all steps.  Small files are read together,
    so small tables take few tasks.
    """
    spark = df.sparkSession
    table = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(table)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(table)


def has_unique_ids(docs: DataFrame) -> bool:
    """Whether each row has a ``doc_id`` of its own."""
    total, distinct = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    return total == distinct


def document_key(docs: DataFrame) -> Column:
    """The document id where it is unique; else the id with a hash of the text, so that equal rows are one document."""
    return F.col("doc_id") if has_unique_ids(docs) else F.struct("doc_id", F.xxhash64("text").alias("of_text"))


def pack_text(text: str) -> Column:
    """A text as compressed UTF-8 bytes; a null text counts as empty.  A shuffle then moves about half as much."""
    import zstandard

    return F.pandas_udf(lambda s: s.map(lambda t: zstandard.ZstdCompressor(level=1).compress((t or "").encode())), "binary")(text)


def unpack_text(data: bytes) -> bytes:
    import zstandard

    return zstandard.ZstdDecompressor().decompress(data)
