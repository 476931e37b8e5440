"""Source mixing, filter audit and manifest against plain Python, over small made-up documents with odd rows."""

import collections
import hashlib
import itertools
import random
import re

import pytest

from convoy.llm import filter_audit, merkle_manifest, queries, source_mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# ``part``, ``row`` and ``slot`` clash with names that the jobs use.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, row int, slot int"
LABELS = "doc_id long, quality int, toxic int"


def made_up_documents():
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words[:rng.choice([20, 400])], k=rng.randint(1, 500))) for _ in range(60)]
    texts += [texts[0]] * 9 + [None, None, "", " \t\n", "ONE TWO THREE", "a # b", "é😀 " * 300, "x" * 5000, " ".join(rng.choices(words, k=30000))]
    sources = ["s1", "s1", "s1", "s2", "s3", "s10", "é", "", None]
    return [(i * 3, t, rng.choice(["en", "en", "de", None, ""]), sources[i % len(sources)], None if t is None else len(t), "p", 0, 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def n_words(text):
    return len(WORD.findall(text or ""))


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    """Share out by weight, fill sources that get too much, and share what is left again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, still_open = {}, share * sum(sizes.values()), set(names)
    while still_open:
        level = left / sum(weight[s] for s in still_open)
        full = {s for s in still_open if weight[s] * level > repeats * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in still_open}
        target |= {s: repeats * sizes[s] for s in full}
        left, still_open = left - sum(target[s] for s in full), still_open - full
    return target


def test_mix_meets_the_targets(docs, rows, none):
    mix = source_mixing.mix_sources(docs, block_words=100)
    taken = [r for r in mix.collect() if r.slot is not None]
    sizes = collections.Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += n_words(text)
    want = plain_targets(sizes)
    by_source = collections.Counter()
    for r in taken:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        by_source[r.source] += r.words
    assert all(abs(by_source[s] - want[s]) <= 1 for s in want)
    # A document's words are taken in turn, and none twice more than another of its source.
    times = {}
    for r in taken:
        count = times.setdefault(r.doc_id, collections.Counter())
        count.update(range(r.first_word, r.first_word + r.words))
    for i, text, *_ in rows:
        size = n_words(text)
        assert all(0 <= k < size and n <= 2 for k, n in times.get(i, {}).items())
    left_out = {r.doc_id for r in mix.where("slot is null").collect()}
    assert left_out == {i for i, *_ in rows} - set(times) and {i for i, t, *_ in rows if not n_words(t)} <= left_out
    assert source_mixing.mix_sources(none).count() == 0


def test_mix_is_even_and_repeatable(docs):
    mix = source_mixing.mix_sources(docs, block_words=100)
    again = source_mixing.mix_sources(docs.repartition(2), block_words=100)
    assert sorted(map(str, mix.collect())) == sorted(map(str, again.collect()))
    words, total, targets = collections.Counter(), 0, {}
    slots = collections.defaultdict(list)
    for r in mix.where("slot is not null").collect():
        slots[r.slot].append(r)
        targets[r.source] = r.target
    places = collections.defaultdict(list)
    for slot in sorted(slots):
        assert len({r.source for r in slots[slot]}) == 1 and sum(r.words for r in slots[slot]) <= 100
        for r in slots[slot]:
            words[r.source] += r.words
            total += r.words
            places[r.source].append(r.place // 100)
        # Any start of the mix is close to the weights: within a few blocks.
        assert all(abs(words[s] - total * t / sum(targets.values())) < 600 for s, t in targets.items())
    # Blocks come in their order, so a source starts again only after its end.
    assert all(p == sorted(p) for p in places.values())


def test_mix_of_repeated_rows_and_ids(spark):
    same = spark.createDataFrame([(None, "a b c", "s")] * 3 + [(1, "a b", "s")] * 2 + [(2, None, None)], "doc_id long, text string, source string")
    mix = source_mixing.mix_sources(same)
    assert mix.select("source", "row").distinct().count() == 6
    assert mix.agg({"words": "sum"}).first()[0] == 19  # one and a half times 13 words, rounded down


def plain_failures(rows):
    first, failed = {}, {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = WORD.findall(text)
        failed[i] = {"A"} if len(words) < 200 else set()
        failed[i] |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        failed[i] |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        failed[i] |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        failed[i] |= {"E"} if text in first else set()
        first.setdefault(text, i)
    return failed


def test_audit_of_every_order(spark, rows, docs, tmp_path):
    labels = [(i, n % 2, int(n % 3 == 0)) for n, (i, *_) in enumerate(rows) if n % 4]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels + labels[:2], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    got = {(r.part, r.filter_order, r.step): r for r in queries.audited_filters(spark, str(tmp_path)).collect()}
    failed, label = plain_failures(rows), {i: (q, t) for i, q, t in labels}
    orders = ["".join(o) for o in itertools.permutations("ABCDE")]
    parts = collections.defaultdict(list)
    for i, _, _, source, *_ in rows:
        parts[source or ""].append(i)
    assert set(got) == {(p, o, s) for p in parts for o in orders for s in range(1, 6)}
    for part, ids in parts.items():
        shapley = collections.Counter()
        for order in orders:
            left = set(ids)
            for step, f in enumerate(order, 1):
                removed = {i for i in left if f in failed[i]}
                before, left = left, left - removed
                r = got[part, order, step]
                assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == (
                    len(left), len(removed), sum(f in failed[i] for i in ids if i not in before), sum(failed[i] == {f} for i in ids),
                    sum(label.get(i, (0, 0))[0] == 1 for i in removed), sum(label.get(i, (0, 0))[1] == 1 for i in removed))
                shapley[f] += len(removed)
        assert all(got[part, o, s].shapley == shapley[f] for o in orders for s, f in enumerate(o, 1))


def test_audit_without_rows_and_with_repeated_rows(spark, none):
    def cells(docs):
        return filter_audit.count_failures(filter_audit.mark_failures(docs, filter_audit.text_failures()), repeat_bit=16)

    assert filter_audit.audit_orders(filter_audit.survivors_of_subsets(cells(none), 5), "ABCDE").count() == 0
    same = spark.createDataFrame([(None, "a", "s")] * 3 + [(7, "a", "t"), (7, "a", "t")], "doc_id long, text string, source string")
    assert {(r.part, r.failed, r.n) for r in cells(same).collect()} == {("s", 1, 1), ("s", 17, 2), ("t", 17, 2)}


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][k:k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def plain_siblings(levels, leaf):
    """The digests beside the way to the root, and the root that follows from another leaf."""
    return [(k ^ 1, level[k ^ 1] if k ^ 1 < len(level) else None) for level, k in ((x, leaf >> t) for t, x in enumerate(levels[:-1]))]


def plain_fold(digest, beside):
    for number, other in beside:
        digest = sha(digest) if other is None else sha(other, digest) if number % 2 == 0 else sha(digest, other)
    return digest


def plain_manifest(rows, found):
    """For each document: leaf, subroot, root, digest of the proof, folded root."""
    def leaf(*fields):
        return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])

    parts = collections.defaultdict(list)
    for i, text, lang, source, n_chars, *_ in sorted(rows, key=lambda r: r[0]):
        parts[lang].append((i, leaf(i, source, lang, n_chars, text), leaf(i, source, lang, found(i, n_chars), text)))
    langs = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: plain_levels([d for _, d, _ in parts[x]]) for x in langs}
    top = plain_levels([trees[x][-1][0] for x in langs])
    out = {}
    for at, x in enumerate(langs):
        for k, (i, digest, seen) in enumerate(parts[x]):
            beside = plain_siblings(trees[x], k) + plain_siblings(top, at)
            out[i] = (digest, trees[x][-1][0], top[-1][0], sha(*[d for _, d in beside if d]), plain_fold(seen, beside))
    return out


# Tampering made up for the test: some documents are found with another length than recorded.
def tampered(i, n_chars):
    return n_chars + 1 if n_chars is not None and i % 4 == 0 else n_chars


def check_manifest(spark, rows):
    docs = spark.createDataFrame([r + (tampered(r[0], r[4]),) for r in rows], SCHEMA + ", seen long").repartition(4)
    got = merkle_manifest.verify_documents(docs, ["doc_id", "source", "lang", "n_chars", "text"], ["doc_id", "source", "lang", "seen", "text"])
    want = plain_manifest(rows, tampered)
    seen = got.collect()
    assert len(seen) == len(rows)
    for r in seen:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) == want[r.doc_id]
        assert r.verified == (r.folded_root == r.root)
    return seen


def test_manifest(spark, rows, none):
    seen = check_manifest(spark, rows)
    assert {r.verified for r in seen} == {True, False}
    assert merkle_manifest.verify_documents(none, ["doc_id", "text"], ["doc_id", "text"]).count() == 0


def test_manifest_of_one_document(spark, rows):
    check_manifest(spark, rows[1:2])


@pytest.mark.parametrize("n", [4096, 4097, 9001])
def test_manifest_with_several_builders(spark, n):
    check_manifest(spark, [(i, f"t{i}", "en" if i % 10 else None, "s", i, "p", 0, 0) for i in range(n)])


def test_manifest_of_repeated_rows(spark):
    same = spark.createDataFrame([(None, "a", None)] * 3 + [(1, "b", "en")] * 2, "doc_id long, text string, lang string")
    got = merkle_manifest.verify_documents(same, ["doc_id", "text"], ["doc_id", "text"])
    assert got.count() == 5 and got.where("verified").count() == 5


def test_places_in_the_log():
    for n in range(1, 70):
        leaves = [sha(str(k)) for k in range(n)]
        levels = plain_levels(leaves)
        log = merkle_manifest.append_nodes(leaves, len(levels) - 1)
        assert len(log) == 32 * sum(map(len, levels))
        for t, level in enumerate(levels):
            for k, digest in enumerate(level):
                at = 32 * merkle_manifest.log_place(t, k, n)
                assert log[at:at + 32].hex() == digest
