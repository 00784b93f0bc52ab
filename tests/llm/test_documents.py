"""Scoring, filtering, mixing, packing and archiving of built rows and sample tables."""

import base64
import hashlib
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickspark.llm import (language_id, length_buckets, mixing, quality_cascade, site_style_tree, toxicity, warc)
from clickspark.session import run_dir


#: Least share of held-out toxic documents to find, after training on a few hundred labels.
TOXIC_FOUND = 0.6


@pytest.fixture(scope="module")
def documents(spark, sf_dir):
    return spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))


def test_language_of_held_out_documents(documents):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(documents.where(~held_out))
    found = language_id.identify(documents.where(held_out).where("length(text) > 60 and lang is not null"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark, documents):
    model = language_id.fit(documents)
    odd = spark.createDataFrame([(None, 1), ("", 2), ("123 !?", 3), ("x", 4)], "text string, score int")
    found = language_id.identify(odd, model).collect()
    assert [r["lang_pred"] == "und" for r in found] == [True, True, True, False]
    assert all(0 <= r["score"] <= 1 for r in found)
    empty = language_id.fit(odd.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in language_id.identify(odd, empty).collect()} == {"und"}


def test_toxicity_chain_on_held_out_documents(spark, sf_dir, documents):
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    chain = toxicity.fit_chain(documents, labels.where("doc_id % 4 > 0"), {"low": "quality = 0", "toxic": "toxic = 1"})
    assert len(chain.models[1].earlier) == 1
    scored = toxicity.score_toxicity(documents, chain).join(labels, "doc_id").where("doc_id % 4 = 0")
    low = scored.agg(F.avg(F.when(F.col("quality") == 0, (F.col("p_low") > 0.5).cast("int"))),
                     F.avg(F.when(F.col("quality") == 1, (F.col("p_low") > 0.5).cast("int")))).first()
    assert low[0] > 0.5 and low[1] < 0.1
    toxic = scored.groupBy("toxic").agg(F.avg((F.col("p_toxic") >= 0.5).cast("int")).alias("flagged")).collect()
    flagged = {r["toxic"]: r["flagged"] for r in toxic}
    assert flagged.get(1, 1) >= TOXIC_FOUND and flagged[0] < 0.05
    odd = spark.createDataFrame([(None, 1), ("", 2), (" ", 3)], "text string, p_toxic int")
    assert all(r["p_toxic"] < 0.5 for r in toxicity.score_toxicity(odd, chain).collect())


def test_exponent_meets_entropy_and_repetition():
    tokens = np.array([1000.0, 100.0, 10.0])
    exponent = mixing.temperature_exponent(tokens, 1110, target_entropy=0.8)
    w = tokens ** exponent / (tokens ** exponent).sum()
    assert -(w * np.log(w)).sum() / math.log(3) == pytest.approx(0.8)
    exponent = mixing.temperature_exponent(tokens, 1110, max_repetition=2)
    w = tokens ** exponent / (tokens ** exponent).sum()
    assert (w * 1110 / tokens).max() == pytest.approx(2)
    assert mixing.temperature_exponent(tokens, 1110, max_repetition=1) == 1


def test_mixture_fills_each_budget(spark, monkeypatch):
    """With blocks of 50 tokens, so that budgets end inside one."""
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 50)
    rows = [(k, "a b c", "big") for k in range(300)] + [(1000 + k, "a b", None) for k in range(30)] + [(7, "", "big"), (8, None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("mix_weight", F.lit("x"))
    found = mixing.mix_sources(docs, max_repetition=3.0).toPandas()
    for source, size in (("big", 900), ("", 60)):
        part = found[found.mix_source == source]
        budget = part.mix_weight.iloc[0] * 960
        assert budget <= part.mix_tokens.sum() < budget + 3
        assert part.groupby("doc_id").size().max() <= math.ceil(budget / size - 1e-9)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_bucket_lengths_are_optimal():
    lengths, counts = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 2, 8, 1, 4, 2])

    def padding(ends):
        return sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))

    best = min(padding((*c, 30)) for c in itertools.combinations(lengths[:-1], 2))
    assert padding(length_buckets.optimal_lengths(lengths, counts, 3)) == best
    assert length_buckets.optimal_lengths(np.array([]), np.array([]), 3) == []


def test_batches_hold_every_row_once(spark):
    rows = [(k, "w " * (k % 40), 1) for k in range(500)] + [(3, None, 1), (3, None, 1), (None, "w " * 900, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, batch_id int")
    found = length_buckets.pack(docs, buckets=4, batch_tokens=200).toPandas()
    assert len(found) == len(rows) and (found.n_tokens <= found.padded_length).all()
    assert not found.duplicated(["batch_id", "batch_slot"]).any()
    batches = found.groupby("batch_id").agg(rows=("n_tokens", "size"), length=("padded_length", "first"))
    assert ((batches.rows * batches.length <= 200) | (batches.rows == 1)).all()
    assert length_buckets.pack(docs.limit(0)).count() == 0


def test_quality_measures_and_verdict(spark):
    good = " ".join(f"word{k}" for k in range(60))
    texts = {"good": good, "short": "a b\na b\n\n é#", "repeats": "x y z " * 40, "symbols": " ".join(f"w{k}#" for k in range(60)),
             "null": None, "empty": "", "lines": "\n".join(["menu item"] * 9 + [good])}
    docs = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id string, text string, kept int")
    found = {r["doc_id"]: r for r in quality_cascade.apply_rules(docs, metrics=quality_cascade.METRICS).collect()}
    assert tuple(found["short"][m] for m in quality_cascade.METRICS) == (5, 6, 1, 1, 0)
    assert tuple(found["null"][m] for m in quality_cascade.METRICS) == (0, 0, 0, 0, 0)
    assert found["repeats"]["n_repeat_words"] == 120 and found["lines"]["n_dup_lines"] == 8
    assert [k for k in texts if found[k]["kept"]] == ["good"]
    plain = {r["doc_id"]: r["kept"] for r in quality_cascade.apply_rules(docs).collect()}
    assert plain == {k: found[k]["kept"] for k in texts}
    assert quality_cascade.apply_rules(docs.limit(0)).count() == 0


def test_main_text_without_site_furniture(spark):
    """Pages made up for the test: a host repeats a line that no markup gives away."""
    def page(k, extra=""):
        return (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a>Home</a></nav><div class='box'>Call us"
                f" today</div><div class='body'><h1>Title &amp; {k}</h1><p>First\n part <b>{k}<br>more<p>Second {k * 7}</div>"
                f"<div class='comments'><p>Nice!</div><script>var a='</p>'</script><footer>f</footer>{extra}</body>")

    rows = [(k, f"https://www.Site.org/{k}", page(k)) for k in range(20)]
    rows += [(50, None, None), (51, "x", ""), (52, "http://other.net", page(1)), (53, "http://a.b", "<p>a<article><p>b</article>")]
    found = {r["page_id"]: r for r in site_style_tree.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3]["text"] == "Title & 3\n\nFirst part 3 more\n\nSecond 21" and found[3]["n_chars"] == 39
    assert found[52]["text"].startswith("Call us today\n\nTitle")
    assert [found[k]["text"] for k in (50, 51, 53)] == ["", "", "b"]


@pytest.mark.parametrize("wrapper", ["class='has-sidebar'", "class='page no-sidebar'", "class='with-menu'",
                                     "id='search-results'", "class='sidebar'"])
def test_article_in_a_wrapper_named_after_a_side_part(wrapper):
    """Pages made up for the test."""
    side = "<div class='comments'><article>Nice!</article></div><div id='comment-12'>Me too</div>"
    for article in ("<article><p>Story<p class='share'>Share</article>", "<main><p>Story</main>"):
        found = site_style_tree.page_blocks(f"<body><div {wrapper}>{article}</div></body>")
        assert [text for _, text, main in found if main] == ["Story"]
    found = site_style_tree.page_blocks(f"<body><div {wrapper}><article><p>Story</article>{side}</div></body>")
    assert [text for _, text, main in found if main] == ["Story"]
    assert site_style_tree.page_blocks(f"<body><nav><div {wrapper}><article>Menu</article></div></nav></body>") == []


def test_side_parts_by_name():
    """Pages made up for the test: side parts inside and outside of an article, and anchors that sound like some."""
    sides = ["<section class='comments-section'><p>No</section>", "<div class='user-comments'>No</div>",
             "<section id='discussion'><article class='comment'><p>No</article></section>", "<div class='left-sidebar'>No</div>",
             "<div class='advert-box'>No</div>", "<div class='ad_wrapper'><p>No</div>", "<div role='alert'>No</div>",
             "<article class='comment'>No</article>"]
    text = ("<h1>Title</h1><p id='share'>One<h2 id='search'>Two</h2><section class='related'><p>Three</section>"
            "<p class='add-on'>Four")
    for side in sides:
        for page in (f"<article>{text}</article>{side}", f"<article>{text}{side}</article>", f"<main>{side}{text}</main>"):
            found = [t for _, t, main in site_style_tree.page_blocks(f"<body>{page}</body>") if main]
            assert found == ["Title", "One", "Two", "Three", "Four"], page
    plain = site_style_tree.page_blocks(f"<body><div class='page with-sidebar'>{text}</div>{''.join(sides[:7:2])}")
    assert [t for _, t, main in plain if main][:5] == ["Title", "One", "Two", "Three", "Four"]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_a_page_reads_the_same_on_a_small_and_a_large_site(spark, tag):
    """Recipes made up for the test: common subheadings stay, boxes that every page has go."""
    def page(k):
        return (f"<body><div class='top'><p>Kitchen</p></div><{tag} class='text'><h1>Dish {k}</h1><h2>Ingredients</h2><ul><li>Salt"
                f"<li>{k} eggs</ul><div class='tip'><p>Rate this dish</div><h2>Method</h2><p>Stir {k} times</{tag}>"
                "<div class='end'>All rights reserved</div></body>")

    rows = [(size * 1000 + k, f"http://site{size}.org/{k}", page(k)) for size in (7, 20, 300) for k in range(size)]
    found = site_style_tree.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in found:
        k = r["page_id"] % 1000
        assert r["text"] == f"Dish {k}\n\nIngredients\n\nSalt\n\n{k} eggs\n\nMethod\n\nStir {k} times"


@pytest.mark.parametrize("sources", [["a"], ["a", "b"], ["a", "a", "a", "a", "b", None]])
def test_pipeline_mixture_keeps_every_document(spark, sources):
    """Small sources are repeated up to the limit; balanced ones stay as they are."""
    rows = [(k, "word " * (k // len(sources) % 7 + 1), sources[k % len(sources)]) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = sorted(map(tuple, corpus_pipeline.mix_sources(spark, docs, "").collect()))
    assert sorted(set(found)) == rows
    if len(sources) < 6:
        assert found == rows
        return
    uses = {s: sum(len(t.split()) for _, t, x in found if x == s) / sum(len(t.split()) for _, t, x in rows if x == s)
            for s in set(sources)}
    assert uses["a"] == 1 and uses["b"] == pytest.approx(1.5, abs=0.03) and uses[None] == pytest.approx(1.5, abs=0.03)


def test_columns_that_clash_with_working_names(spark):
    """Columns of any name come back unchanged, but those that an operator says it replaces."""
    rows = [(k, f"{'word ' * 60}{k}", "ab"[k % 2], k, k + 1, k + 2, k + 3) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _key int, _order int, N_Tokens int, Kept int")
    extra = ["_key", "_order", "N_Tokens", "Kept"]

    def values(found, replaced=()):
        names = ["doc_id", *[c for c in extra if c not in replaced]]
        assert sorted(map(tuple, found.select(*names).collect())) == sorted(map(tuple, docs.select(*names).collect()))

    values(mixing.mix_sources(docs))
    values(length_buckets.pack(docs), ["N_Tokens"])
    assert [r["n_tokens"] for r in length_buckets.pack(docs).collect()] == [61] * 40
    judged = quality_cascade.apply_rules(docs, quality_cascade.BASE_RULES[:1])
    values(judged, ["Kept"])
    assert {r["kept"] for r in judged.collect()} == {True}
    plain = docs.withColumn("text", F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda k: F.concat(
        F.lit("w"), F.hash("doc_id", k).cast("string")))))
    for name, stage in corpus_pipeline.STAGES[:4]:
        values(stage(spark, plain, ""))


def test_measures_match_counting_one_by_one(spark, documents):
    """Every measure of whole sample documents against a plain count."""
    found = {r["doc_id"]: r for r in quality_cascade.apply_rules(documents, metrics=quality_cascade.METRICS).collect()}
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for doc in documents.collect():
        text = doc["text"] or ""
        words, lines, seen, again = word.findall(text), [x for x in text.split("\n") if word.search(x)], Counter(), set()
        seen.update(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        for k in range(len(words) - 2):
            if seen[tuple(words[k:k + 3])] > 1:
                again |= {k, k + 1, k + 2}
        wanted = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
                  "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again)}
        assert {m: found[doc["doc_id"]][m] for m in wanted} == wanted


def test_language_sample_takes_the_smallest_hashes(spark):
    """Also where one text fills most of a language, and where a language has few texts."""
    rows = [(f"text {k}", "a") for k in range(3000)] + [("copy", "b")] * 5000 + [(f"rare {k}", "b") for k in range(30)]
    rows += [("12 34", "c"), (None, "a"), ("only", "c"), ("none", None)]
    texts = spark.createDataFrame(rows, "text string, lang string").repartition(5).withColumn("hash", F.xxhash64("text"))
    found = language_id._smallest_hashes(texts.where("text is not null and lang is not null"), 50)
    wanted = {}
    for lang in "abc":
        hashes = sorted(r["hash"] for r in texts.where(f"lang = '{lang}' and text rlike '[a-z]'").collect())[:50]
        wanted |= {(lang, h): n for h, n in Counter(hashes).items()}
    assert found == wanted


def test_common_headings_stay_however_large_a_site_is(spark):
    """Pages made up for the test: five headings, one a page, and a notice in every article."""
    box = "<div class='box'>Call us today</div>"
    page = F.concat(F.lit(f"<body>{box}<article><h2>Heading "), F.col("id") % 5, F.lit("</h2><p>Story "), "id",
                    F.lit("</p><div class='note'>All rights reserved</div></article>"))
    pages = spark.range(20_000).select(F.col("id").alias("page_id"), F.lit("http://large.org/").alias("url"), page.alias("html"))
    plain = spark.createDataFrame([(-1, "http://large.org/", f"<body>{box}<p>No article</p>")], pages.schema)
    found = site_style_tree.extract_text(pages.union(plain)).cache()
    right = F.concat(F.lit("Heading "), F.col("page_id") % 5, F.lit("\n\nStory "), "page_id")
    assert found.where("page_id >= 0").where(F.col("text") != right).count() == 0
    assert found.where("page_id < 0").first()["text"] == "No article"


def test_archives_round_trip(spark):
    """Payloads made up for the test, one of which looks like an archive itself."""
    odd = "x\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    rows = [(4, "http://a/ b", "same"), (2, "http://a", "same"), (2, "http://a", "same"), (9, None, None), (8, "u", ""),
            (5, "u", odd), (6, "v", odd), (None, "w", "same"), (7, "é\n", "é" * 70_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    folder = f"{run_dir(spark, 'archive-test')}/warc"
    warc.write_archives(warc.resolve_revisits(pages), folder, "2024-01-01T00:00:00Z")
    found = warc.resolve_reading(warc.read_archives(spark, folder)).drop("url").collect()
    first = {"same": 2, "": 8, odd: 5, "é" * 70_000: 7}
    want, used = [], set()
    for page_id, _, html in sorted(rows, key=lambda r: r[0] or 99):
        data, original = (html or "").encode(), first[html or ""]
        response = original == page_id and original not in used
        used.add(original)
        want.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if response else "revisit", None if response else original))
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    records = warc.resolve_revisits(pages, min_bytes=5)
    assert records.where("refers_to is not null").count() == 1
    assert warc.resolve_revisits(pages.limit(0)).count() == 0


def test_presence_features_stop_at_text_ends():
    apart = language_id.presence(pa.array(["ab", "cd", None]))
    assert (apart[0] == language_id.presence(pa.array(["ab"]))[0]).all() and not apart[2].any()
