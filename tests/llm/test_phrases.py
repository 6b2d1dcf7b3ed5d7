"""Collocations against a plain count of every phrase, and the trie they are counted with."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from candela.llm import phrase_mining
from candela.llm.byte_trie import build_trie
from tests.llm.common import LOWER, ODD


def plain_collocations(rows, longest, least, top):
    """``lang -> [(phrase, a, l, r, n, score)]`` by counting every run of words."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = {}
    for lang, f in counts.items():
        frequent = [p for p, n in f.items() if len(p) > 1 and n >= least]
        covered = set()
        for p in frequent:
            inner = {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}
            covered |= {q for q in inner if 100 * f[p] >= 80 * f[q]}
        scored = []
        for p in set(frequent) - covered:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((" ".join(p), f[p], f[p[:k]], f[p[k:]], sizes[lang], score))
        scored.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        if scored:
            out[lang] = scored[:top]
    return out


def invented_texts():
    """Made-up texts of few words, so that phrases repeat; with odd marks, spaces, letters and languages."""
    rng = random.Random(5)
    stems = ["new", "York", "city", "of", "the", "É", "日本", "a", "A", "x\u00a0y", "b"]
    rows = []
    for i in range(120):
        words = rng.choices(stems, k=rng.randint(0, 40))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "!"]) for w in words)
        rows.append((text, rng.choice(["en", "en", "e", None, "n\n"])))
    return rows + [(t, "en") for t in ODD] + [("New York " * 3000, "en")]


@pytest.mark.parametrize(("window", "per_trie"), [(1 << 20, 1000), (64, 40)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, window, per_trie):
    monkeypatch.setattr(phrase_mining, "WINDOW", window)
    rows = invented_texts()
    docs = spark.createDataFrame([(t, g, 1, "p") for t, g in rows], "text string, lang string, n int, phrase string")
    found = phrase_mining.mine_phrases(docs, least=6, top=25, per_trie=per_trie)
    got = defaultdict(list)
    for r in found.orderBy("lang", "rank").collect():
        assert r["rank"] == len(got[r["lang"]]) + 1
        got[r["lang"]].append((r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]))
    assert got == plain_collocations(rows, 4, 6, 25)


def test_texts_are_read_as_often_with_many_tries_as_with_one(spark):
    docs = spark.createDataFrame(invented_texts(), "text string, lang string")
    read = []
    for per_trie in (10_000, 10):
        rows = spark.sparkContext.accumulator(0)

        def counted(batches, rows=rows):
            for batch in batches:
                rows.add(batch.num_rows)
                yield batch

        phrase_mining.mine_phrases(docs.mapInArrow(counted, docs.schema), least=6, per_trie=per_trie)
        read.append(rows.value)
    assert read[0] == read[1] > 0


def test_no_rows_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("one two", "en"), (None, None)], "text string, lang string")
    assert phrase_mining.mine_phrases(docs).count() == 0
    assert phrase_mining.mine_phrases(docs.limit(0)).count() == 0


def test_trie_finds_exactly_its_keys():
    rng = np.random.default_rng(1)
    keys = sorted({bytes(rng.integers(0, 256 if i % 2 else 3, rng.integers(1, 9), np.uint8)) for i in range(3000)})
    trie = build_trie(pa.array(keys, pa.binary()))
    assert [int(trie.key_at[trie.find(k)]) for k in keys] == list(range(len(keys)))
    known = {k[:i] for k in keys for i in range(len(k) + 1)}
    others = {k + bytes([b]) for k in keys[::50] for b in range(256)} - known
    assert all(trie.find(k) == -1 for k in others)
