"""Duplicate operators against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from candela.llm import batches, key_filter, substring_dedup, vector_links
from candela.llm.decontamination import find_leaks
from candela.llm.key_filter import without
from candela.llm.line_dedup import remove_repeated_lines
from candela.llm.near_duplicates import near_duplicates
from candela.llm.repeats import anchors
from candela.llm.substring_dedup import remove_repeated_strings
from candela.llm.vector_links import link_vectors
from tests.llm.common import ODD, changed, documents, prose, split_words


def _components(ids, linked):
    label = {i: i for i in ids}
    while True:
        least = {i: min([label[i], *(label[j] for j in ids if linked(i, j))]) for i in ids}
        if least == label:
            return label
        label = least


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 120)
    texts = [*ODD, base, base.upper(), *(changed(base, [k, k + 9]) for k in range(0, 100, 5)), changed(base, list(range(0, 120, 8))), prose(2, 80)]
    sets = []
    for t in texts:
        w = split_words(t)
        sets.append({tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    near = lambda a, b: a != b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    expected = _components(range(len(texts)), near)
    got = {r["id"]: (r["n_shingles"], r["component"]) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), expected[i]) for i in expected}
    assert near_duplicates(documents(spark, [])).count() == 0


def test_repeated_lines_match_brute_force(spark):
    line = prose(3, 30)
    texts = [*ODD, f"{line}\n{prose(4, 20)}\nshort line", f"{prose(5, 9)}\n{line}", f"{changed(line, [2, 7])}\n{line} more\nshort line", changed(line, list(range(12))), line]
    long = prose(13, 300)
    texts += [long, changed(long, list(range(0, 300, 10))), changed(long, list(range(0, 300, 4))), " ".join(long.split(" ")[:245])]
    texts += ["All rights reserved.\na b c d\nnext", "x y z\nall rights reserved.\n\na b c d e\nNext", "x y z w\nreserved. all rights\na b c\n"]
    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for part in (text or "").split("\n"):
            words = split_words(part)
            now = set(words)
            repeated = words and any(100 * len(now & s) >= 80 * len(now | s) for s in seen)
            if words:
                seen.append(now)
            if not repeated:
                kept.append(part)
        expected[i] = None if text is None else "\n".join(kept)
    got = remove_repeated_lines(documents(spark, texts))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected
    assert got.columns == ["doc_id", "text", "component", "score", "lines_removed"]


def test_a_text_of_very_many_equal_lines_keeps_the_first(spark):
    texts = ["one two three\n" * 200_000 + "the end", None, "the end\n\n"]
    got = {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_lines(documents(spark, texts)).collect()}
    kept = sorted(got.items())
    assert [row for _, row in kept] == [("one two three\nthe end", 199_999), (None, 0), ("\n", 1)]


def test_tables_may_have_columns_named_like_those_of_the_steps(spark):
    own = ["_gone", "gone", "_maybe", "maybe", "id", "_id"]
    docs = spark.createDataFrame([(i, "one two three\nnumber %d" % i, *[c] * 5, "x") for i, c in enumerate("abc")], ["doc_id", "text", *own])
    cut = remove_repeated_lines(docs)
    assert cut.columns == [*docs.columns, "lines_removed"]
    assert sorted((r["doc_id"], r["text"].count("\n"), r["id"]) for r in cut.collect()) == [(0, 1, "a"), (1, 0, "b"), (2, 0, "c")]
    left = without(docs, "doc_id", docs.where("doc_id = 1").select("doc_id"))
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [0, 2]
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_repeated_strings_match_brute_force(spark):
    length, shared = 200, prose(6, 90)
    texts = [*ODD, "a" * 700, f"x{shared}y", f"{prose(7, 30)}{shared}", shared[50:300], "é" * 150, prose(8, 60)]
    data = [(t or "").encode() for t in texts]
    count = {}
    for d in data:
        for i in range(len(d) - length + 1):
            count[d[i : i + length]] = count.get(d[i : i + length], 0) + 1
    for r in remove_repeated_strings(documents(spark, texts), length=length).collect():
        d = data[r["id"]]
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = True
        assert r["kept"] == np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert (r["n_bytes"], r["n_removed"]) == (len(d), gone.sum())
        assert r["n_spans"] == np.count_nonzero(np.diff(np.r_[False, gone].astype(int)) == 1)


def test_leaks_are_found_despite_changed_words(spark):
    item = prose(9, 40)
    items = spark.createDataFrame([(0, item), (1, None), (2, "too short"), (3, prose(10, 14))], "item_id bigint, text string")
    texts = [
        *ODD, f"{prose(11, 50)} {item} {prose(12, 50)}", changed(item, [5, 11, 17, 23, 29, 35]), changed(item, list(range(0, 40, 3))),
        " ".join(item.split(" ")[:16]), " ".join(item.split(" ")[:11]), prose(10, 14).upper(),
    ]
    n = len(ODD)
    found = {(r["id"], r["item"]) for r in find_leaks(documents(spark, texts), items).collect()}
    assert found == {(n, 0), (n + 1, 0), (n + 3, 0), (n + 5, 3)}


def test_leaks_of_short_items_are_found_whatever_words_changed(spark):
    items, texts, expected = [], [], set()
    for n in range(1, 17):
        item = " ".join(f"word{n}x{i}" for i in range(n))
        items.append((n, item))
        allowed = n - -(-80 * n // 100)
        for places in [*combinations(range(n), allowed), range(allowed + 1)]:
            if len(places) == allowed:
                expected.add((len(texts), n))
            texts.append(f"some {changed(item, places)} more")
    found = find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r["id"], r["item"]) for r in found.collect()} == expected


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((60, 16))
    near = np.repeat(points[:6], 20, axis=0) + 0.08 * rng.standard_normal((120, 16))
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate([*points, *near])]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:180]}
    label = {i: g for i, _, g in rows}
    linked = lambda a, b: a != b and a in unit and b in unit and label[a] == label[b] and unit[a] @ unit[b] >= 0.93
    ids = [r[0] for r in rows]
    component = _components(ids, linked)
    expected = {i: (sum(bool(linked(i, j)) for j in ids), component[i]) for i in ids}
    assert {r["id"]: (r["n_links"], r["component"]) for r in link_vectors(table, 0.93).collect()} == expected


def test_a_large_group_of_vectors_does_not_hide_missed_pairs(spark, monkeypatch):
    # So small a search misses pairs of this table at first, as the usual one does in large tables.
    for name, value in {"TABLES": 2, "BLOCK": 16, "AUDITED": 300}.items():
        monkeypatch.setattr(vector_links, name, value)
    rng = np.random.default_rng(1)
    pairs = np.repeat(rng.standard_normal((600, 32)), 2, axis=0) + 0.16 * rng.standard_normal((1200, 32))
    group = rng.standard_normal(32) + 0.01 * rng.standard_normal((600, 32))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate([*pairs, *group])], "vec_id bigint, embedding array<double>, label int")
    unit = pairs / np.linalg.norm(pairs, axis=1, keepdims=True)
    linked = {2 * i for i in np.flatnonzero((unit[::2] * unit[1::2]).sum(axis=1) >= 0.93)}
    component = {r["id"]: r["component"] for r in link_vectors(table, 0.93, k=4).collect()}
    assert len(linked) > 500
    assert sum(component[i + 1] == i for i in linked) >= 0.97 * len(linked)


def test_strings_to_compare_again_are_cut_out_once(spark):
    # Made-up text without repeats: every run of strings is cut out, and together they are no longer than the text.
    text = np.random.default_rng(3).integers(97, 123, 20_000, np.uint8).tobytes()
    texts = spark.createDataFrame([(7, 0, text)], "id bigint, begin bigint, text binary")
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    starts = np.concatenate([start for start, *_ in anchors(data, offsets, 200, 64)])
    places = spark.createDataFrame([(7, int(s)) for s in starts], "id bigint, start bigint")
    cuts = substring_dedup._cut_out(texts, places, 200, 64).collect()
    assert sum(len(r["text"]) for r in cuts) == len(text)
    assert all(r["text"] == text[r["begin"] : r["begin"] + len(r["text"])] for r in cuts)


def test_a_key_filter_has_room_for_its_keys(spark):
    n = 3_000_000
    table = key_filter.key_filter(spark.range(n).select(F.xxhash64("id").alias("key")), "key", n).value
    others = np.random.default_rng(2).integers(-(1 << 63), 1 << 63, 100_000)
    assert key_filter.passes(table, others).mean() < 0.07


def test_tasks_get_long_texts_a_few_at_a_time(spark):
    docs = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))

    def sizes(found):
        for batch in found:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    found = [r["n"] for r in batches.stored(docs.mapInArrow(sizes, "n bigint"), "sizes").collect()]
    assert sum(found) > 4000 * 10_000 and max(found) < 2 * batches.SLICE_BYTES
