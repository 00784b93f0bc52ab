"""Joins and removals of shared text against brute-force versions on built rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickspark.llm import digest_index, ngram_join, repeated_hashes, substring_dedup
from clickspark.llm.components import connected_components
from clickspark.llm.words import TextBlock
from clickspark.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def built_documents():
    """Texts made up for the test: near copies, shared passages, odd and empty texts."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(4000)]
    base = [rng.choices(words, k=rng.randint(60, 300)) for _ in range(12)]
    passage = rng.choices(words, k=70)
    texts = [None, "", " \n\t ", "one two", "ONE two", "é ü", "A" * 2000, "same " * 120]
    for words_of in base:
        texts.append(" ".join(words_of))
        for changes in (1, 3, 8, 20):
            copy = list(words_of)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\n".join(copy))
        texts.append(" ".join(words_of[:30] + passage + words_of[30:]))
    rows = [(k, t) for k, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[3], (500, texts[9].upper()), (500, texts[8])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in built_documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, n int").repartition(5)


def expected_groups(rows):
    sets = []
    for _, text in rows:
        w = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in set(group)}
    return sorted((rows[k][0], len(sets[k]), smallest[group[k]]) for k in range(len(rows)))


@pytest.mark.parametrize("tile, rows", [(ngram_join.TILE_NGRAMS, ngram_join.ROWS), (ngram_join.TILE_NGRAMS, 2), (400, 1)])
def test_near_duplicates_match_brute_force(docs, tile, rows, monkeypatch):
    """Also with tiles so small that every group is cut into bands and pairs of tiles, and blocks of a row or two."""
    monkeypatch.setattr(ngram_join, "TILE_NGRAMS", tile)
    monkeypatch.setattr(ngram_join, "ROWS", rows)
    found = ngram_join.near_duplicate_groups(docs).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == expected_groups(built_documents())


@pytest.mark.parametrize("cost, pairs", [(0, 1 << 20), (200, 1 << 20), (10**9, 1 << 20), (0, 7)])
def test_overlaps_count_shared_ngrams(monkeypatch, cost, pairs):
    """All pairs counted one by one, all multiplied, or each n-gram by its number of rows."""
    monkeypatch.setattr(ngram_join, "DENSE_COST", cost)
    monkeypatch.setattr(ngram_join, "PAIRS", pairs)
    rng = np.random.default_rng(0)
    rows = [np.unique(rng.integers(0, 60, size=n)) for n in rng.integers(1, 40, size=30)]
    wanted = [[len(np.intersect1d(a, b)) for b in rows[10:]] for a in rows[:10]]
    assert ngram_join._overlaps(rows[:10], rows[10:]).tolist() == wanted
    same = ngram_join._overlaps(rows, rows, 2)
    np.fill_diagonal(same, 0)
    assert same.tolist() == [[len(np.intersect1d(a, b)) if a is not b else 0 for b in rows] for a in rows]


def test_a_chain_of_dissimilar_documents_is_not_multiplied(monkeypatch):
    """2,000 texts that each share half of their n-grams with the next one: all in one group, no two similar."""
    counted = []
    pairs = ngram_join._pairs
    monkeypatch.setattr(ngram_join, "_pairs", lambda *x: (counted.append(len(p[0])) or p for p in pairs(*x)))
    rows = [np.arange(50 * k, 50 * k + 100) for k in range(2000)]
    shared = ngram_join._overlaps(rows, rows, 2)
    assert shared[5, 6] == 50 and shared[5, 7] == 0
    # Each of the two rows with an n-gram meets both: all n-grams were counted so, none multiplied.
    assert sum(counted) == 4 * 50 * 1999


def test_rows_sent_follow_the_input(spark, monkeypatch):
    """Eight times the texts and slices, with shuffles that cut into eight parts each."""
    monkeypatch.setattr(repeated_hashes, "BITS_PER_SHUFFLE", 3)
    monkeypatch.setattr(repeated_hashes, "HASHES_HELD", 4000)
    sent = []
    for size, slice_bits in ((400, 4), (3200, 7)):
        words = F.transform(F.sequence(F.lit(1), F.lit(100)), lambda k: F.hash("id", k).cast("string"))
        docs = spark.range(0, size, 1, size // 100).select(F.array_join(words, " ").alias("text"))
        sliced = repeated_hashes.sliced_hashes(docs, "text", lambda t: TextBlock(t).word_hashes(), slice_bits)
        rows = sliced.collect()
        assert sum(len(r["hashes"]) for r in rows) == 4 * 100 * size
        assert {r["slice"] for r in rows} == set(range(2 ** slice_bits))
        sent.append(len(rows))
    assert sent[1] <= 1.5 * 8 * sent[0]


def test_near_duplicates_of_nothing(spark, docs):
    assert ngram_join.near_duplicate_groups(docs.limit(0)).count() == 0
    kept = ngram_join.keep_one_of_each(docs.where("doc_id < 4 or doc_id is null"))
    assert kept.columns == docs.columns


def test_components_of_chain_star_and_ring(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}, 200: 200, 201: 200, 202: 200}


def test_repeated_passages_match_brute_force(docs):
    rows = built_documents()
    first = {}
    for doc_id, text in rows:
        w = WORD.findall(text or "")
        for k in range(len(w) - 49):
            key = tuple(w[k:k + 50])
            first[key] = min(first.get(key, doc_id), doc_id)
    want = []
    for doc_id, text in rows:
        w = WORD.findall(text or "")
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < doc_id for j in range(50)}
        want.append((doc_id, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    found = substring_dedup.remove_repeated_passages(docs)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert sum(r[3] for r in want) > 1000
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_difference_cover_has_every_distance():
    cover, period = substring_dedup.COVER, substring_dedup.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_copies_are_dropped_within_and_across_batches(spark):
    rows = [(1, "Same"), (9, "sAME"), (9, "same"), (2, None), (3, ""), (None, "lone"), (4, "SÄme")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string")
    folder = run_dir(spark, "index-test")
    index = digest_index.open_index(spark, "index_test_a", folder, buckets=4)
    report = digest_index.copy_report(docs, index).collect()
    assert len(report) == len(rows)
    kept = sorted((r["keep_id"] or 0, r["group_size"]) for r in report if r["kept"])
    assert kept == [(0, 1), (3, 2), (4, 1), (9, 3)]
    assert {r["text_sha256"] for r in report if r["keep_id"] == 3} == {hashlib.sha256(b"").hexdigest()}
    # The index opens again under another name and still knows the texts.
    again = digest_index.open_index(spark, "index_test_b", folder, buckets=4)
    later = spark.createDataFrame([(20, "SAME", "x"), (21, "new", "x"), (22, "new", "y")], docs.schema)
    fresh = digest_index.keep_new(later, again)
    assert [tuple(r) for r in fresh.collect()] == [(22, "new", "y")] and fresh.columns == docs.columns
    assert digest_index.keep_new(later, again).count() == 0


def test_copies_match_brute_force_on_a_filled_index(spark):
    """Texts made up for the test, in three batches; the index knows those of the batches before."""
    rng = random.Random(9)
    texts = [None, "", *[f"{'Aa'[k % 2]}É{k // 2}" for k in range(40)]]
    index = digest_index.open_index(spark, "index_test_c", run_dir(spark, "index-test"), buckets=4)
    known = {}
    for batch in range(3):
        rows = [(batch * 1000 + k, rng.choice(texts)) for k in range(60)]
        rng.shuffle(rows)
        groups = {}
        for doc_id, text in rows:
            groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
        want = [(i, known.get(key, max(ids)), len(ids), key not in known and i == max(ids), hashlib.sha256(key.encode()).hexdigest())
                for key, ids in groups.items() for i in ids]
        report = digest_index.copy_report(spark.createDataFrame(rows, "doc_id long, text string"), index)
        assert sorted(map(tuple, report.collect())) == sorted(want)
        known |= {key: max(ids) for key, ids in groups.items() if key not in known}
