"""A Merkle tree over all documents, with a proof for each that it belongs to the dataset.

Each part of the dataset (a language, say) has a tree of its own, and the roots
of these trees are the leaves of one more.  A tree is built by builders that are
aligned: each takes the leaves whose numbers share all but the last bits,
appends nodes to a log as soon as they are complete, and hands its top node on
to the builders of the next tier.  In such a log, the place of a node follows
from its number and the size of its subtree, so proofs find siblings without a
search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoy.llm.documents import stored
from convoy.llm.running_totals import with_running_totals

# Each builder takes up to 2 ** LEVELS leaves.
LEVELS = 12
DIGEST_BYTES = 32


def leaf_digest(fields: Sequence[str]) -> Column:
    """SHA-256 over the fields, in hex: each as its length in bytes, a colon and its UTF-8 text, or ``-`` where it is null."""
    texts = [F.col(c).cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def join_digests(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def append_nodes(leaves: Sequence[str], height: int) -> bytes:
    """The log of a subtree with ``height`` levels above its leaves: every node's digest, in the order of completion.

    A node without a partner at the end of its level is hashed alone.
    """
    log, open_nodes = [], []

    def append(level: int, digest: str) -> None:
        log.append(digest)
        open_nodes.append((level, digest))
        while len(open_nodes) > 1 and open_nodes[-2][0] == level:
            (_, right), (_, left) = open_nodes.pop(), open_nodes.pop()
            level, digest = level + 1, join_digests(left, right)
            log.append(digest)
            open_nodes.append((level, digest))

    for leaf in leaves:
        append(0, leaf)
    while open_nodes[-1][0] < height:
        level, alone = open_nodes.pop()
        append(level + 1, join_digests(alone))
    return bytes.fromhex("".join(log))


def log_place(level: int, number: int, n_leaves: int) -> int:
    """Where the node ``number`` of ``level`` stands in the log of a subtree with ``n_leaves`` leaves.

    Before it stand all nodes that were complete before its first leaf came
    (twice the number of leaves so far, less one for each tree among them),
    and the rest of its own subtree.
    """
    first = number << level
    below = min(n_leaves - first, 1 << level)
    subtree = sum(-(-below >> t) for t in range(level + 1))
    return 2 * first - first.bit_count() + subtree - 1


def siblings(log: bytes, n_leaves: int, height: int, leaf: int) -> list[str]:
    """The siblings on the way from a leaf to the top: ``l`` or ``r`` for their side and the digest; ``-`` where there is none."""
    path = []
    for level in range(height):
        number = leaf >> level
        other = number ^ 1
        if other << level >= n_leaves:
            path.append("-")
        else:
            at = log_place(level, other, n_leaves) * DIGEST_BYTES
            path.append("lr"[number < other] + log[at:at + DIGEST_BYTES].hex())
    return path


def fold(leaf: str, path: Sequence[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for step in path:
        leaf = join_digests(step[1:], leaf) if step[0] == "l" else join_digests(leaf, step[1:])
    return leaf


def _build_block(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("number")
    of_part = int(nodes["n_nodes"].iloc[0])
    # The only builder of a part stops at its root.
    height = min((of_part - 1).bit_length(), LEVELS)
    log = append_nodes(nodes["digest"].tolist(), height)
    return pd.DataFrame([{"part": nodes["part"].iloc[0], "number": int(nodes["number"].iloc[0]) >> LEVELS, "n_leaves": len(nodes), "height": height,
                          "n_nodes": -(-of_part >> LEVELS), "log": log, "digest": log[-DIGEST_BYTES:].hex()}])


def build_trees(nodes: DataFrame) -> list[DataFrame]:
    """The logs of all builders, tier by tier, for leaves with ``part``, ``number`` (from 0), ``n_nodes`` (of the part) and ``digest``.

    Each builder's row has the ``part``, its ``number``, the ``log`` and the
    ``digest`` of its top.  The last tier has one builder for each part.
    """
    tiers = []
    while not tiers or not tiers[-1].where("n_nodes > 1").isEmpty():
        blocks = nodes.select("part", "number", "n_nodes", "digest").groupBy("part", F.shiftright("number", LEVELS).alias("block"))
        tiers.append(stored(blocks.applyInPandas(
            _build_block, "part string, number long, n_leaves int, height int, n_nodes long, log binary, digest string")))
        nodes = tiers[-1]
    return tiers


def _paths_in_block(blocks: pd.DataFrame) -> pd.DataFrame:
    b = blocks.iloc[0]
    return pd.DataFrame({"part": b["part"], "number": [(int(b["number"]) << LEVELS) + i for i in range(b["n_leaves"])],
                         "path": [siblings(b["log"], b["n_leaves"], b["height"], i) + list(b["path"]) for i in range(b["n_leaves"])]})


def paths_below(tier: DataFrame, paths: DataFrame) -> DataFrame:
    """``path`` to the root for each leaf of a tier's builders, from the paths of the builders' own tops."""
    return tier.join(paths, ["part", "number"]).groupBy("part", "number").applyInPandas(_paths_in_block, "part string, number long, path array<string>")


def _prove_block(leaves: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    b = blocks.iloc[0]
    first = int(b["number"]) << LEVELS
    paths = [siblings(b["log"], b["n_leaves"], b["height"], n - first) + list(b["path"]) for n in leaves["number"]]
    return pd.DataFrame({"doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": b["subroot"], "root": b["root"],
                         "proof_sha256": [join_digests(*[s[1:] for s in p]) for p in paths],
                         "folded_root": [fold(leaf, p) for leaf, p in zip(leaves["found"], paths)]})


def verify_documents(docs: DataFrame, fields: Sequence[str], found: Sequence[str], part: str = "lang") -> DataFrame:
    """Build the manifest over ``fields`` of all documents, and check each document as it was ``found`` against it.

    ``fields`` and ``found`` name columns in the same order: the values that
    the manifest is built from, and those that a later reader sees.  Returns
    for each document its ``doc_id``, ``leaf``, the roots ``subroot`` of its
    part and ``root`` of the dataset, ``proof_sha256`` (over all siblings up to
    the root), ``folded_root`` (which follows from the values found and those
    siblings) and ``verified``.  Leaves stand in the order of ``doc_id``, then
    of their digests; a null ``part`` comes before all others.  Null fields
    have a leaf of their own kind, repeated rows a leaf each, and an empty
    table gives no rows.
    """
    # The key of a null part sorts before those of all texts.
    key = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = stored(docs.select(key.alias("part"), "doc_id", leaf_digest(fields).alias("digest"), leaf_digest(found).alias("found"), F.lit(1).alias("one")))
    sizes = leaves.groupBy("part").agg(F.count("*").alias("n_nodes"))
    numbered = stored(with_running_totals(leaves, "part", ["doc_id", "digest", "found"], {"number": "one"}).join(sizes, "part"))
    tiers = build_trees(numbered)

    tops = tiers[-1].select(F.lit("").alias("all"), F.col("part").alias("of_part"), "digest", F.lit(1).alias("one"))
    n_parts = tops.count()
    tops = stored(with_running_totals(tops, "all", ["of_part"], {"number": "one"}).select(
        F.col("all").alias("part"), "number", F.lit(n_parts).cast("long").alias("n_nodes"), "digest", "of_part"))
    upper = build_trees(tops)
    paths = upper[-1].select("part", "number", F.array().cast("array<string>").alias("path"))
    for tier in reversed(upper):
        paths = paths_below(tier, paths)
    roots = tops.join(paths, ["part", "number"]).join(upper[-1].select("part", F.col("digest").alias("root")), "part").select(
        F.col("of_part").alias("part"), F.col("digest").alias("subroot"), "root", "path")
    roots = stored(roots)

    paths = roots.select("part", F.lit(0).cast("long").alias("number"), "path")
    for tier in reversed(tiers[1:]):
        paths = paths_below(tier, paths)
    blocks = tiers[0].join(paths, ["part", "number"]).join(roots.drop("path"), "part")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proofs = numbered.groupBy("part", F.shiftright("number", LEVELS).alias("number_of_block")).cogroup(
        blocks.groupBy("part", "number")).applyInPandas(_prove_block, schema)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
