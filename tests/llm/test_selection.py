"""Importance resampling against a plain version, and URL templates on invented hosts."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from candela.llm import importance_sampling
from candela.llm.url_templates import host_and_path, judge_urls
from tests.llm.common import LOWER, ODD, documents, prose


def plain_features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def plain_draw(texts, target, percent, least, longest):
    corpus, wanted = (Counter(b for t in side for b in plain_features(t, longest)[1]) for side in (texts, target))
    s_all, t_all = corpus.total() + 10000, wanted.total() + 10000
    rows = {}
    for i, text in enumerate(texts):
        n_words, found = plain_features(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [n_words, len(found), weight, score, None]
    order = sorted((i for i, r in rows.items() if r[0] >= least), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(order[: percent * len(order) // 100], 1):
        rows[i][4] = rank
    return rows


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_draw_equals_a_plain_version(spark, monkeypatch, longest):
    texts = [*ODD, "Ein-Satz,mit\x00ZEICHEN é9", "ab" * 3000, *(prose(i, 5 + i, "abcd") for i in range(60))]
    target = [None, *(prose(i, 30, "abc") for i in range(9))]
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance_sampling.resample(documents(spark, texts), goal, percent=40, longest=longest)
    got = {r["id"]: [r["n_words"], r["n_features"], r["weight"], r["score"], r["rank"]] for r in found.collect()}
    assert got == plain_draw(texts, target, 40, 20, longest)


def test_parts_of_a_long_text_give_the_same_features():
    text = f"{prose(3, 400)} {'long' * 100} {prose(4, 50)}".encode()
    whole = next(importance_sampling.features(text, 3))
    parts = list(importance_sampling.features(text, 3, step=17))
    assert sum(n for n, _ in parts) == whole[0]
    assert Counter(x for _, s in parts for x in s.tolist()) == Counter(whole[1].tolist())


def test_equal_scores_and_empty_tables(spark):
    docs = spark.createDataFrame([(i % 50, "word " * 30) for i in range(100)], "doc_id bigint, text string")
    found = importance_sampling.resample(docs, docs.limit(0)).where("rank is not null").collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 26))
    assert importance_sampling.resample(docs.limit(0), docs).count() == 0


def test_hosts_and_paths(spark):
    urls = {
        None: ("", ""), "": ("", ""), "no scheme.org/a": ("", ""), "http://HOST.Org": ("host.org", ""),
        "x://É.org/A/b?c=/d#e": ("É.org", "/A/b"), "http://a.b#f/g": ("a.b", ""), "a://b://c": ("b:", "//c"),
        "http://a.b/new\nline": ("a.b", "/new\nline"),
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = df.select("url", *[c.alias(n) for c, n in zip(host_and_path(F.col("url")), "hp")]).collect()
    assert {r["url"]: (r["h"], r["p"]) for r in got} == urls


RULES = [("good.net/", "allow"), ("shop.net/", "allow"), ("shop.net/ads/", "block"), ("shop.net/ads/x/", "allow"), ("bad.net/a", "block")]


def test_templates_learn_from_the_pages_that_rules_decide(spark):
    # Invented addresses: article numbers vary, and only some of them fall under a rule.
    urls = [f"http://www.shop.net/ads/{i}" for i in range(300)] + [f"http://www.shop.net/news/{i}.html" for i in range(300)]
    urls += [f"http://bad.net/{'ab'[i % 2]}{i}" for i in range(200)] + [f"http://good.net/{i}/{i}" for i in range(50)]
    urls += ["http://shop.net/ads/x/1", "http://notshop.net/ads/1", "http://new.org/", "http://shop.net", None, None]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, verdict string")
    rows = {r["id"]: r for r in judge_urls(pages, RULES).collect()}
    assert len(rows) == len(urls)
    by_url = {urls[i]: r for i, r in rows.items()}
    for i in range(300):
        ad, news = by_url[f"http://www.shop.net/ads/{i}"], by_url[f"http://www.shop.net/news/{i}.html"]
        assert (ad["rule"], ad["verdict"], ad["template"]) == ("shop.net/ads/", "block", "www.shop.net/ads/*")
        assert (news["rule"], news["verdict"]) == ("shop.net/", "allow")
    # No rule fits these, but all labelled pages beside them are blocked.
    unruled = [by_url[f"http://bad.net/b{i}"] for i in range(1, 200, 2)]
    assert {(r["rule"], r["verdict"], r["template"]) for r in unruled} == {(None, "block", "bad.net/*")}
    assert by_url["http://shop.net/ads/x/1"]["rule"] == "shop.net/ads/x/"
    assert by_url["http://notshop.net/ads/1"]["rule"] is None
    assert by_url["http://shop.net"]["rule"] is None
    assert {by_url[u]["verdict"] for u in ("http://notshop.net/ads/1", "http://new.org/", "http://shop.net", None)} == {"allow"}


def test_without_labelled_pages_all_are_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c"), (1, "http://a.b/c"), (2, None)], "page_id bigint, url string")
    assert [r["verdict"] for r in judge_urls(pages, []).collect()] == ["allow"] * 3
    assert judge_urls(pages.limit(0), RULES).count() == 0
