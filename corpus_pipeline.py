"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes all that the one before kept, and its result is written
before the next one starts, so that a failed run can be looked into and no
stage is computed twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm import fuzzy_lines, near_duplicates, packing, repeated_passages, toxicity
from convoy.llm.documents import in_small_batches
from convoy.llm.queries import toxicity_model
from convoy.session import checkpoint_dir


# Python workers live on from stage to stage and keep the memory of their largest batch.
BATCH_ROWS = 200


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, where those that an operator adds can't replace them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return in_small_batches(docs, BATCH_ROWS).select("doc_id", "text", F.struct(F.lit(None).alias("none"), *others).alias("document"))


def _whole(done: DataFrame, docs: DataFrame, new_length: bool = False) -> DataFrame:
    """The columns of ``docs`` again, with ``n_chars`` counted anew where texts have changed."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars") if new_length else None
    return done.select([F.col(c) if c in ("doc_id", "text") else length if new_length and c == "n_chars" else F.col("document")[c].alias(c)
                        for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from the labels, doesn't find toxic; all of them where there are no labels."""
    return _whole(toxicity.score(_apart(docs), toxicity_model(spark, docs, sf_dir)).where("predicted = 0"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that stand elsewhere; those of which nothing is left go."""
    done = fuzzy_lines.drop_repeated_lines(_apart(docs))
    return _whole(done.where(~((F.col("n_dropped") > 0) & (F.trim("text") == ""))), docs, new_length=True)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.keep_first(in_small_batches(docs, BATCH_ROWS), percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes and more that stand earlier; those of which nothing is left go."""
    done = repeated_passages.remove_repeats(_apart(docs)).where("n_removed = 0 or n_removed < n_bytes")
    # A cut inside a character leaves bytes that are no text.
    text = F.pandas_udf(lambda s: s.map(lambda b: bytes(b).decode("utf-8", "ignore")), "string")
    return _whole(done.withColumn("text", text("remaining")), docs, new_length=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all documents and their places in training sequences."""
    return packing.pack_documents(in_small_batches(docs, BATCH_ROWS))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("passage_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; results are kept in the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
