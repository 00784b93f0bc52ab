"""Ranked search, vector groups and the prefix trie against brute-force versions on built rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickspark.llm import conversation_trie, lexical_search, vector_groups

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def best_documents(docs, queries, k):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    n = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in having.items()}
    rows = []
    for item, text in set(queries):
        scored = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n // length
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text) if t in c)
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("terms_per_pass, cells", [(8192, 1 << 23), (40, 1 << 23), (8192, 1)])
def test_search_matches_scoring_everything(spark, monkeypatch, terms_per_pass, cells):
    """Also with several passes over the documents, and with chunks of a few documents."""
    monkeypatch.setattr(lexical_search, "CHUNK_CELLS", cells)
    rng = random.Random(1)
    words = [f"w{k}" for k in range(300)] + ["É1", "naïve", "the"]
    weights = [1 / (k + 1) for k in range(300)] + [0.1, 0.1, 3]
    docs = [(k, " ".join(rng.choices(words, weights, k=rng.randint(1, 80)))) for k in range(400)]
    docs += [(1000 + k, docs[7][1].upper()) for k in range(30)]
    docs += [(2000, None), (2001, ""), (2002, "--- !"), (2003, "w5 " * 30_000), (2003, "w5, the_w6")]
    queries = [(k, " ".join(rng.choices(words, weights, k=20)) + " w5 w5") for k in range(9)]
    queries += [(20, None), (21, "..."), (22, "unheard"), (23, "É1"), (23, "É1"), (24, docs[7][1])]
    found = lexical_search.search(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, query string").repartition(5),
        spark.createDataFrame(queries, "item_id long, text string"), k=7, terms_per_pass=terms_per_pass)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == best_documents(docs, queries, 7)


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0


def vector_rows():
    rng = np.random.default_rng(2)
    rows = []
    for label in ("a", "b", None):
        for center in rng.normal(size=(12, 24)):
            for spread in (0, 0, 0.01, 0.03, 0.04, 0.05, 0.2):
                rows.append((center + spread * rng.normal(size=24), label))
    one = rows[0][0]
    rows += [(one * 3, "a"), (one * 1e200, "a"), (one[:20], "a"), (np.zeros(24), "a"), (None, "a"), ([], "a"), ([None] * 24, "a"),
             ([float("nan")] * 24, "a"), ([float("inf")] + [0.0] * 23, "a")]
    order = rng.permutation(len(rows))
    return [(int(k), None if v is None else [x if x is None else float(x) for x in v], label, 1)
            for k, (v, label) in zip(order, rows)] + [(5, [float(x) for x in one], "a", 1)]


def expected_vector_groups(rows):
    units = []
    for _, vector, label, _ in rows:
        values = np.array([np.nan if x is None else x for x in vector or [0]], float)
        usable = label is not None and np.isfinite(values).all() and values.any()
        values = values / np.abs(values).max() if usable else None
        units.append(values / np.linalg.norm(values) if usable else None)
    group, links = list(range(len(rows))), [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            if (units[a] is not None and units[b] is not None and rows[a][2] == rows[b][2]
                    and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.98):
                links[a], links[b] = links[a] + 1, links[b] + 1
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in set(group)}
    return sorted((rows[k][0], links[k], smallest[group[k]], rows[k][0] == smallest[group[k]]) for k in range(len(rows)))


@pytest.mark.parametrize("tile, list_size", [(2048, 1024), (2048, 10), (16, 10), (5, 1024)])
def test_vector_groups_match_brute_force(spark, monkeypatch, tile, list_size):
    """Also with many lists, and with tiles so small that lists are compared in parts."""
    monkeypatch.setattr(vector_groups, "TILE", tile)
    monkeypatch.setattr(vector_groups, "LIST_SIZE", list_size)
    rows = vector_rows()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, twin int").repartition(4)
    found = vector_groups.near_duplicate_vectors(vectors)
    assert sorted(map(tuple, found.collect())) == expected_vector_groups(rows)


def test_vector_groups_without_usable_vectors(spark):
    vectors = spark.createDataFrame([(1, None, 3), (None, [0.0], 3)], "vec_id long, embedding array<float>, label int")
    found = vector_groups.near_duplicate_vectors(vectors)
    assert {tuple(r) for r in found.collect()} == {(1, 0, 1, True), (None, 0, None, True)}
    assert vector_groups.near_duplicate_vectors(vectors.limit(0)).count() == 0


def expected_trie(conversations):
    members, children, totals, rows = defaultdict(list), defaultdict(list), {}, []
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(totals[c][0] for c in children[node]) or 1, saved + sum(totals[c][1] for c in children[node]))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.fixture
def uneven_partitions(spark):
    """Keep small partitions apart, so that long conversations are spread over several."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("height", [2, 3, 16])
def test_trie_matches_brute_force(spark, uneven_partitions, height):
    """Chat turns made up for the test; one conversation holds most of them, another many copies' opening."""
    rng = random.Random(4)
    turns = {c: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "é", ""])) for _ in range(rng.choice([1, 3, 20]))]
             for c in range(-3, 40)}
    turns[100] = [("user", "hi")] * 300
    turns[101] = turns[100][:290] + [("user", "bye")]
    turns |= {c: turns[5] for c in range(200, 900)}
    rows = [(c, n, *turn, 1) for c, own in turns.items() for n, turn in enumerate(own)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(6)
    silent = spark.createDataFrame([(5000,), (5,), (None,)], "conv_id long")
    found = conversation_trie.prefix_trie(df, silent, height=height)
    assert sorted(map(tuple, found.collect()), key=repr) == expected_trie(turns | {5000: []})


def test_trie_of_odd_turns(spark):
    """Chat turns made up for the test: null values, a repeated row, and turns of no conversation."""
    rows = [(1, None, None, "b"), (1, None, "", None), (1, 2, "user", "x"), (1, 2, "user", "x"), (None, 1, "user", "x"),
            (2, -1, "", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    expected = expected_trie({1: [("", ""), ("", "b"), ("user", "x"), ("user", "x")], 2: [("", "")]})
    assert sorted(map(tuple, conversation_trie.prefix_trie(df).collect()), key=repr) == expected
    assert conversation_trie.prefix_trie(df.limit(0)).count() == 0
