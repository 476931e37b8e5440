"""Corpus jobs against plain Python, over small made-up texts with nulls, empty and long texts, ties and repeats."""

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from convoy.llm import (components, fuzzy_lines, hamming_search, language_model, near_duplicates, packing, piece_encoding,
                        quality_rules, queries, repeated_passages, toxicity, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key string, n_words int"


def corpus():
    """Made-up documents; ``key`` and ``n_words`` clash with names that the jobs use."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=60))
    texts += [texts[3], texts[3] + " end", texts[5] + "\n" + passage, passage + "\n" + texts[6], passage[7:]]
    texts += [None, "", "  \n\t ", "a", "a b", "é😀 " * 50, "x" * 300, " ".join(rng.choices(words, k=6000))]
    return [(i, t, "k", 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_quality_counts(docs, none):
    got = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    for i, text, *_ in corpus():
        words, text = WORD.findall(text or ""), text or ""
        seen, covered = collections.Counter(zip(words, words[1:], words[2:])), set()
        for k in range(len(words) - 2):
            if seen[tuple(words[k:k + 3])] > 1:
                covered |= {k, k + 1, k + 2}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (r.base_failed and r.kept)
    assert quality_rules.apply_rules(none).count() == 0


def test_near_duplicates(docs, none):
    sets = {}
    for i, text, *_ in corpus():
        w = words_of(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates.link_near_duplicates(none).count() == 0


@pytest.mark.parametrize("percent", [60, 85, 95])
def test_linked_sets_share_a_difference_from_the_hub(percent):
    rng = np.random.default_rng(percent)

    def changed(items, share):
        kept = items[rng.random(len(items)) > share]
        return np.unique(np.concatenate([kept, rng.integers(0, 10**6, int(share * len(items)), dtype=np.uint64)]))

    met = 0
    for size in rng.integers(5, 80, 400):
        hub = np.unique(rng.integers(0, 10**6, size, dtype=np.uint64))
        middle = changed(hub, rng.random() * 0.4)
        sets = [changed(middle, rng.random() * 0.15) for _ in range(5)]
        found = [near_duplicates.differences(hub, s, percent) for s in sets]
        for (s, (s_linked, _, s_first, s_second)), (t, (t_linked, _, t_first, t_second)) in itertools.combinations(zip(sets, found), 2):
            union = len(np.union1d(s, t))
            if (s_linked and t_linked) or np.array_equal(s, t) or 100 * (len(s) + len(t) - union) < percent * union:
                continue
            met += 1
            assert np.intersect1d(s_second if t_linked else s_first, t_second if s_linked else t_first).size
    assert met > 50


def test_copies_with_changes_of_their_own_are_not_confirmed_one_by_one(spark, monkeypatch):
    # Made-up texts: copies that share one changed word and have three more of their own, too many to be linked.
    words = [f"word{i}" for i in range(200)]
    rows = [(0, " ".join(words))]
    for i in range(1, 13):
        copy = list(words)
        copy[100] = "changed"
        for at in (5 + 7 * i, 107 + 6 * i, 10 + 7 * (i + 5) % 80):
            copy[at] = f"own{i}"
        rows.append((i, " ".join(copy)))
    confirm, asked = near_duplicates._confirmed, []
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *args: asked.append(pairs.count()) or confirm(pairs, *args))
    found = near_duplicates.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("kept").count() == len(rows)
    assert sum(asked) == 0


def test_difference_maps_never_tell_more_than_the_sets():
    rng = np.random.default_rng(5)
    for size in rng.integers(1, 300, 200):
        hub, s, t = (np.unique(rng.integers(0, 2 * size, size).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in range(3))
        bits = near_duplicates.difference_map(hub, s) ^ near_duplicates.difference_map(hub, t)
        assert sum(int(b).bit_count() for b in bits.view(np.uint64)) <= len(np.setxor1d(s, t))


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (None, "one two three four five six"), (2, "other")]
    assert near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).count() == 2


def test_repeated_passages(docs, none, spark):
    seen, want = set(), {}
    for i, text, *_ in corpus():
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(raw[k:k + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want[i] = (len(raw), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum()), kept)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.remaining)) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == want
    assert repeated_passages.remove_repeats(none).count() == 0
    twice = spark.createDataFrame([(7, "y" * 50), (7, "z" * 50), (None, None)], "doc_id long, text string")
    assert repeated_passages.remove_repeats(twice).count() == 3


def test_repeated_rows_keep_their_text(spark):
    rng = random.Random(4)
    text, other = ("".join(rng.choices("abcdefgh ", k=400)) for _ in range(2))
    rows = [(1, text), (1, text), (None, other), (None, other), (2, text[50:300] + other[:50]), (3, "z" + other)]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, bytes(r.remaining).decode()) for r in got) == sorted(
        [(1, text), (1, text), (0, other), (0, other), (2, other[:50]), (3, "z")])


def test_similar_lines(spark, none):
    # Made-up lines: copies that differ in case, digits and punctuation, and one that stands alone.
    rows = [(1, "Please call the office at 555 today\nA line that nobody else has written here"),
            (2, "please call the office at 777 today!\nshort one"), (3, "short one"), (4, None), (5, "")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in
           fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 2, 0), 2: ("short one", 2, 1), 3: ("short one", 1, 0), 4: (None, 0, 0), 5: ("", 1, 0)}
    assert fuzzy_lines.drop_repeated_lines(none).count() == 0


def test_lines_with_changed_words(spark):
    # Made-up lines, each with a copy in which up to a fifth of the words are changed, left out or added.
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(2000)]
    rows = []
    for i in range(400):
        line = rng.choices(words, k=rng.choice([5, 6, 8, 10, 15, 20, 40, 100]))
        copy = list(line)
        for at in rng.sample(range(len(line)), len(line) // 5):
            copy[at] = rng.choice([rng.choice(words)] * 3 + ["", copy[at] + " " + rng.choice(words)] * (len(line) > 5))
        rows += [(i, " ".join(line)), (1000 + i, " ".join(copy))]
    alike = {i for (i, a), (_, b) in zip(rows[::2], rows[1::2]) if fuzzy_lines.edit_similarity(a.split(), b.split()) >= 0.8}
    got = {r.doc_id: r.n_dropped for r in fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(alike) > 300 and sum(got[1000 + i] for i in alike) >= 0.98 * len(alike)
    assert not any(n for i, n in got.items() if i - 1000 not in alike)


def test_lines_with_a_shared_part_are_not_confirmed_one_by_one(spark, monkeypatch):
    common = " ".join(f"common{chr(97 + i)}" for i in range(24))
    own = [" ".join(f"own{chr(97 + i)}{chr(97 + j)}" for j in range(16)) for i in range(12)]
    rows = [(i, f"{common} {x}") for i, x in enumerate(own)] + [(20, f"{common} {own[0]} more"), (21, f"{common} {own[1]} more")]
    confirm, asked = fuzzy_lines._confirmed, []
    monkeypatch.setattr(fuzzy_lines, "_confirmed", lambda pairs, *args: asked.append(pairs.count()) or confirm(pairs, *args))
    for at_once in (fuzzy_lines.PAIRS_AT_ONCE, 1):
        monkeypatch.setattr(fuzzy_lines, "PAIRS_AT_ONCE", at_once)
        found = fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_dropped > 0")
        assert sorted(r.doc_id for r in found.collect()) == [20, 21]
    assert sum(asked) <= 2 * 2


def test_repeated_words_count_in_the_maps_of_lines():
    words, starts = np.array([7, 7, 7, 900, 7, 900], np.uint64), np.array([0, 4])
    maps = [m.view(np.uint64) for m in fuzzy_lines.word_maps(words, starts)]
    assert [sum(int(m[i]).bit_count() for m in maps) for i in range(2)] == [4, 2]
    assert all(int(m[1]) & ~int(m[0]) == 0 for m in maps)


def test_only_hashes_of_lines_are_dealt_to_buckets(spark, monkeypatch):
    # Made-up lines: two that share most of their words, and one that shares none.
    words = [f"word{chr(97 + i)}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "changed"])), (3, "nobody else has written any such line here")]
    stored, tables = fuzzy_lines.stored, []
    monkeypatch.setattr(fuzzy_lines, "stored", lambda df: tables.append(df) or stored(df))
    found = fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_dropped) for r in found.collect()) == [(1, 0), (2, 1), (3, 0)]
    assert [sorted(t.columns) for t in tables if "bucket" in t.columns] == [["bucket", "node"]]


def test_short_and_unspaced_lines(spark):
    # Made-up lines: a short sentence, and Chinese and Thai ones, the second Chinese one with one character changed.
    chinese, thai = "请在星期五之前把表格交给办公室的同事", "กรุณาส่งแบบฟอร์มก่อนวันศุกร์"
    rows = [(1, f"Thank you all!\n{chinese}\n{thai}"), (2, f"thank you, all\n{chinese.replace('五', '四')}\n{thai}\nno"), (3, "no")]
    got = {r.doc_id: r.text for r in fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "no", 3: "no"}


def test_edit_similarity():
    assert fuzzy_lines.edit_similarity(list("kitten"), list("sitting")) == pytest.approx(1 - 3 / 7)
    assert fuzzy_lines.edit_similarity([], []) == 1 and fuzzy_lines.edit_similarity([1], []) == 0


def test_language_model(docs, none):
    texts = {i: words_of(t) for i, t, *_ in corpus()}
    ones = collections.Counter(w for t in texts.values() for w in t)
    twos = collections.Counter(p for t in texts.values() for p in zip(t, t[1:]))
    total = sum(ones.values())
    got = {r.doc_id: (r.n_words, r.log_score) for r in language_model.score(docs).collect()}
    for i, words in texts.items():
        own, pairs, score = collections.Counter(words), collections.Counter(zip(words, words[1:])), 0.0
        for before, w in zip([None, *words], words):
            if twos[before, w] > pairs[before, w]:
                score += math.log((twos[before, w] - pairs[before, w]) / (ones[before] - own[before]))
            else:
                score += math.log(0.4 * max(ones[w] - own[w], 1) / (total - len(words)))
        assert got[i] == (len(words), pytest.approx(score))
    assert language_model.score(none).count() == 0


def test_corpus_scores_use_two_words_of_context(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    texts = {i: words_of(t) for i, t, *_ in corpus()}
    ngrams = lambda words: collections.Counter(tuple(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    everywhere = sum(map(ngrams, texts.values()), collections.Counter())
    total = sum(map(len, texts.values()))
    got = {r.doc_id: r.log_score for r in queries.language_model_scores(spark, scratch).collect()}
    for i, words in texts.items():
        own, score = ngrams(words), 0.0
        others = lambda gram: everywhere[gram] - own[gram]
        for k in range(len(words)):
            for n in (3, 2, 1):
                gram = tuple(words[k - n + 1:k + 1]) if k >= n - 1 else None
                if n == 1 or gram and others(gram) > 0:
                    share = others(gram) / others(gram[:-1]) if n > 1 else max(others(gram), 1) / (total - len(words))
                    score += math.log(0.4 ** (3 - n) * share)
                    break
        assert got[i] == pytest.approx(score)


def test_pieces_equal_the_library(docs, none):
    library = piece_encoding.WordTableEncoder(piece_encoding.piece_model()).pieces
    got = {r.doc_id: r for r in piece_encoding.encode(docs, digests=True).collect()}
    for i, text, *_ in corpus():
        ids = library.encode(text or "")
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() and got[i].n_tokens == len(ids)
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_encoding.encode(none).count() == 0
    odd = ["▁", " ▁a", "a  b ", "\x00\t\r\n", " "]
    ids, decoded = piece_encoding.WordTableEncoder(piece_encoding.piece_model()).encode(pa.array(odd))
    assert ids.to_pylist() == library.encode(odd) and decoded.to_pylist() == library.decode(library.encode(odd))


def test_packing(docs, none):
    encoder = packing.byte_encoder()
    rows = packing.pack_documents(docs).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in corpus():
        ids, at = np.array([*encoder.encode(text or "", allowed_special="all"), 1], "<u4"), 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    assert packing.pack_documents(none).count() == 0


def test_code_search(spark):
    rng = random.Random(1)
    codes = [rng.getrandbits(64) - (1 << 63) for _ in range(200)]
    rows = list(enumerate(codes + codes[:20] * 2 + [None]))
    index = spark.createDataFrame(rows, "vec_id long, code long")
    got = collections.defaultdict(list)
    for r in hamming_search.search(index, index.where("vec_id % 40 = 0"), k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.distance, r.neighbor_id))
    mask = (1 << 64) - 1
    for i, code in rows[:-1:40]:
        assert got[i] == sorted(((code ^ c) & mask).bit_count() and (((code ^ c) & mask).bit_count(), j) or (0, j) for j, c in rows[:-1] if j != i)[:5]
    assert hamming_search.search(index.limit(0), index.limit(0)).count() == 0


def test_code_search_with_many_ties(spark):
    # Every code of two bits is equally far from the code 0.
    codes = [0] + [1 << a | 1 << b for a, b in itertools.combinations(range(60), 2)]
    index = spark.createDataFrame(list(enumerate(codes)), "vec_id long, code long")
    got = hamming_search.search(index, index.where("vec_id = 0"), k=5).orderBy("rank").collect()
    assert [(r.neighbor_id, r.distance) for r in got] == [(i, 2) for i in range(1, 6)]


def test_archives(spark, scratch):
    rows = [(1, "u1", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "a\r\nb", None), (4, "u4", "é" * 90_000)]
    pages = warc.mark_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    names = warc.write_archives(pages, scratch)
    got = {r.record_id: r for r in warc.read_archives(spark, scratch, names).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "urn:page:1": ("revisit", "urn:page:2"), "urn:page:2": ("response", None), "urn:page:3": ("response", None), "urn:page:4": ("response", None)}
    assert bytes(got["urn:page:4"].payload).decode() == rows[3][2] and got["urn:page:1"].payload_bytes == len(rows[0][2])
    record = warc.record_bytes(1, "u", b"abc", None)
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"abc", b"abd"))
    with pytest.raises(ValueError):
        warc.parse_record(record[:-1])


def test_toxicity_learns_pairs(spark):
    # Made-up rule: two harmless terms are toxic together only.
    rng = random.Random(2)
    rows = [(i, " ".join(["alpha"] * (i % 2) + ["omega"] * (i // 2 % 2) + rng.choices(["sun", "sea", "sky", "tree"], k=3))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 3)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    more = spark.createDataFrame([(1, "alpha sun"), (2, "omega sun"), (3, "Omega, alpha sun"), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score(more, model).collect()} == {1: 0, 2: 0, 3: 1, 4: 0}
    # Without labels nothing is known to be toxic.
    assert {(r.score, r.predicted) for r in toxicity.score(more, toxicity.train(docs, labels.limit(0))).collect()} == {(0.0, 0)}


def test_components(spark):
    # Made-up links: a long chain, a star and scattered ones with loops and repeats.
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    least = {i: i for link in links for i in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: m for i, m in least.items() if i != m}
