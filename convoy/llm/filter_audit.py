"""Shows what each of several filters removes, for every order in which they could be applied.

Documents are first counted by the set of filters that they fail.  A walk in
Gray code order then visits every subset of the filters by switching one filter
at a time, and keeps count of the documents that survive.  Whatever a step of
any order does is a difference between two of these subsets.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BREAKS = r"[\x20\x09-\x0D]+"


def text_failures(text: str = "text", min_words: int = 200, min_distinct_percent: int = 50, max_capital_percent: int = 2,
                  symbols: str = "#$%&*|") -> list[Column]:
    """Conditions of four filters: too few words, too few distinct words, too many capital letters A-Z, a symbol.

    A null text counts as an empty one.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # Breaks at the ends leave empty words; they are not counted.
    words = F.array_remove(F.split(whole, WORD_BREAKS), "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    return [n < min_words, 100 * distinct < min_distinct_percent * n,
            100 * F.regexp_count(whole, F.lit("[A-Z]")) > max_capital_percent * F.length(whole),
            F.length(F.translate(whole, symbols, "")) < F.length(whole)]


def mark_failures(docs: DataFrame, failures: Sequence[Column], part: str = "source", text: str = "text") -> DataFrame:
    """``doc_id``, ``part`` (null: empty), ``failed`` (bit i: the condition i holds) and ``digest`` of each document's text."""
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(failures)), F.lit(0))
    return docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
                       F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"))


def count_failures(marked: DataFrame, repeat_bit: int, counted: Sequence[str] = ()) -> DataFrame:
    """Documents by ``part`` and ``failed``: their number ``n`` and the sums of the columns ``counted``.

    Also applies a filter against repeated texts, with the bit ``repeat_bit``
    of ``failed``: a document fails where one with a smaller ``doc_id`` has the
    same text (a null id is the smallest).  Of rows with equal ids and texts,
    one counts as the first.  Copies are counted together before they meet, so
    many copies of a text are few rows.
    """
    one = F.struct("doc_id", "part", "failed", *counted)
    texts = marked.groupBy("digest", "part", "failed").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in counted], F.min(one).alias("first"))
    texts = texts.withColumn("is_first", F.col("first") == F.min("first").over(Window.partitionBy("digest")))
    first = {"n": F.lit(1), **{c: F.col("first")[c] for c in counted}}
    passes = {c: F.when(F.col("is_first"), v).otherwise(0).cast("long") for c, v in first.items()}
    split = F.array(F.struct(F.col("failed"), *[v.alias(c) for c, v in passes.items()]),
                    F.struct(F.col("failed").bitwiseOR(F.lit(repeat_bit)).alias("failed"), *[(F.col(c) - v).alias(c) for c, v in passes.items()]))
    return texts.select("part", F.inline(split)).where("n > 0").groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in first])


def _walk(cells: pd.DataFrame, n_filters: int, columns: Sequence[str]) -> dict[str, list[int]]:
    """What survives each subset of the filters, by the subset's bits."""
    failed, counts = cells["failed"].to_numpy(), cells[list(columns)].to_numpy()
    active = np.zeros(len(cells), dtype=int)
    states = np.zeros((1 << n_filters, len(columns)), dtype=np.int64)
    subset, survivors = 0, counts.sum(axis=0)
    states[0] = survivors
    for step in range(1, 1 << n_filters):
        switched = step & -step
        subset ^= switched
        hit = (failed & switched) > 0
        if subset & switched:
            survivors = survivors - counts[hit & (active == 0)].sum(axis=0)
            active += hit
        else:
            active -= hit
            survivors = survivors + counts[hit & (active == 0)].sum(axis=0)
        states[subset] = survivors
    return {c: states[:, i].tolist() for i, c in enumerate(columns)}


def survivors_of_subsets(cells: DataFrame, n_filters: int, counted: Sequence[str] = ()) -> DataFrame:
    """One row for each ``part``; its arrays ``n`` and ``counted`` hold, at each subset's bits, what survives those filters."""
    columns = ["n", *counted]

    def walk(of_part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"part": of_part["part"].iloc[0], **_walk(of_part, n_filters, columns)}])

    return cells.groupBy("part").applyInPandas(walk, "part string, " + ", ".join(f"{c} array<long>" for c in columns))


def audit_orders(survivors: DataFrame, names: str, counted: Sequence[str] = ()) -> DataFrame:
    """One row for each part, order of the filters and step; ``names`` has one letter for each filter, from bit 0 on.

    ``kept`` and ``removed`` count documents after and in the step;
    ``redundant`` those that fail its filter but went before, ``unique_fails``
    those that fail no other filter, and ``<column>_lost`` what the step takes
    from each column of ``counted``.  ``shapley`` sums up what the filter
    removes over all orders.
    """
    n_filters, lost = len(names), "".join(f", {c}_lost long" for c in counted)
    everything = (1 << n_filters) - 1

    def differences(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in parts:
            for part in frame.to_dict("records"):
                n, rows = part["n"], []
                gone = lambda c, before, bit: part[c][before] - part[c][before | bit]
                shapley = [sum(math.factorial(s.bit_count()) * math.factorial(n_filters - 1 - s.bit_count()) * gone("n", s, 1 << f)
                               for s in range(everything + 1) if not s >> f & 1) for f in range(n_filters)]
                for order in itertools.permutations(range(n_filters)):
                    before = 0
                    for step, f in enumerate(order, 1):
                        bit, name = 1 << f, "".join(names[i] for i in order)
                        removed = gone("n", before, bit)
                        rows.append([part["part"], name, step, n[before | bit], removed, gone("n", 0, bit) - removed, gone("n", everything ^ bit, bit),
                                     *[gone(c, before, bit) for c in counted], shapley[f]])
                        before |= bit
                yield pd.DataFrame(rows, columns=columns)

    schema = f"part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long{lost}, shapley long"
    columns = [c.split()[0] for c in schema.split(", ")]
    return survivors.mapInPandas(differences, schema)
