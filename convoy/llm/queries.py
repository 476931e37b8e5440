"""Corpus jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm import (filter_audit, fuzzy_lines, hamming_search, language_model, near_duplicates, packing, piece_encoding, quality_rules,
                        repeated_passages, source_mixing, toxicity, warc)
from convoy.session import checkpoint_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.apply_rules(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def held_out(key: str = "doc_id"):
    """A fifth of all documents, by a checksum of the id; their labels are never learnt from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.FactorizationMachine:
    labels = read(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.train(docs, labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled documents that are not held out."""
    docs = read(spark, folder, "documents")
    return toxicity.score(docs, toxicity_model(spark, docs, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return piece_encoding.encode(read(spark, folder, "documents"), digests=True)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"))


def nearest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by the binary codes of their signs, of every vector whose id is divisible by 100."""
    codes = read(spark, folder, "embeddings").select("vec_id", hamming_search.sign_code("embedding").alias("code"))
    return hamming_search.search(codes, codes.where("vec_id % 100 = 0"), k=10)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, pages with equal content once, and list the records read back from the archives."""
    archives = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    names = warc.write_archives(warc.mark_revisits(read(spark, folder, "pages")), archives)
    page = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return warc.read_archives(spark, archives, names).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, linked from 85 % shared five-word shingles on."""
    return near_duplicates.link_near_duplicates(read(spark, folder, "documents"), percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of 100 bytes and more that stand earlier are removed."""
    cut = repeated_passages.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document, by trigram counts with backoff."""
    return language_model.score(read(spark, folder, "documents"), order=3)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after lines that stand elsewhere, exactly or nearly, are dropped."""
    return fuzzy_lines.drop_repeated_lines(read(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", "text")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, at one and a half times the corpus."""
    mix = source_mixing.mix_sources(read(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, repeats=2)
    # ``row`` numbers the documents of a source, so documents with the same id stay apart.
    return mix.groupBy("source", "row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken")).select(
        "doc_id", "size", "source_size", "target", "taken")


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source in every order: A words, B variety, C capitals, D symbols, E repeats."""
    wanted = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(*[F.max(F.when(c, 1).otherwise(0)).alias(n) for n, c in wanted.items()])
    marked = filter_audit.mark_failures(read(spark, folder, "documents"), filter_audit.text_failures())
    labelled = marked.join(labels, "doc_id", "left").fillna(0, list(wanted))
    cells = filter_audit.count_failures(labelled, repeat_bit=16, counted=list(wanted))
    return filter_audit.audit_orders(filter_audit.survivors_of_subsets(cells, 5, list(wanted)), "ABCDE", list(wanted))
