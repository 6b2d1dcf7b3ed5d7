"""Exact round trips of the encodings and archives, and held-out accuracy of the models."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candela.llm import language_id, ordinal_quality, piece_sampling, token_file, warc
from candela.llm.batches import vocabulary_file
from corpus_pipeline import known_language, piece_sequences
from tests.llm.common import ODD, documents, prose


def test_sampled_pieces_spell_the_text(spark):
    docs = documents(spark, [*ODD, " lead  and trail ", prose(1, 50), prose(1, 50)])
    once, again, other = (
        {r["doc_id"]: r for r in piece_sampling.decode(piece_sampling.encode(d, seed=s)).collect()}
        for d, s in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    for i, r in once.items():
        assert r["decoded"] == r["text"] == other[i]["decoded"]
        assert r["piece_ids"] == again[i]["piece_ids"]
    last = max(once)
    assert once[last]["piece_ids"] != other[last]["piece_ids"]
    assert once[last]["piece_ids"] != once[last - 1]["piece_ids"]


def test_token_files_hold_what_the_library_gives(spark):
    # Invented texts around the places where words are cut.
    texts = [*ODD, "It's a  test\n\n of we'LL 1st x 　 y.", "<|endoftext|> x<|endoftext|>", prose(2, 4000)]
    files = token_file.write_tokens(documents(spark, texts))
    library = Tokenizer.from_str(vocabulary_file("byte_bpe_50k.json").decode())
    expected = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    got = []
    for r in files.orderBy("first_id").collect():
        with open(r["path"].removeprefix("file:"), "rb") as f, token_file.pa.PythonFile(f) as file:
            got += np.concatenate(list(token_file.read_blocks(file))).tolist()
    assert got == [i for ids in expected for i in ids]
    rows = token_file.read_tokens(files).orderBy("id").collect()
    assert [r["n_tokens"] for r in rows] == [len(x) for x in expected]
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, expected)])[:-1].tolist()


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    ids = np.random.default_rng(0).integers(0, 1 << 32, 1003, dtype=np.uint32)
    planes = token_file.to_planes(ids, bits)
    assert len(planes) == (32 if bits else 4)
    assert (token_file.from_planes(planes, len(ids)) == ids).all()


def test_archives_return_every_page(spark):
    page = "<p>" + prose(3, 60)
    rows = [(5, "http://a/ b", page), (3, None, page), (9, "http://c", page), (1, "u", None), (2, "u", ""), (4, "u", "é\r\n\r\nx"), (6, "u", "same"), (7, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["id"]: r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        data, first = (html or "").encode(), 3 if html == page else i
        r = found[i]
        assert (r["size"], r["digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["type"], r["refers_to"]) == (("response", None) if first == i else ("revisit", first))
        assert r["payload"] == (data if first == i else b"")


def test_damaged_archives_are_refused():
    good = warc.format_record(1, "u", b"hello", 5, hashlib.sha256(b"hello").hexdigest(), None)
    assert [r.payload for r in warc.read_records(io.BytesIO(good + good))] == [b"hello"] * 2
    # Deliberately damaged: cut short, another payload, and a length that is too small.
    plain = gzip.decompress(good)
    for bad in (good[:-9], gzip.compress(plain.replace(b"hello", b"jello")), gzip.compress(plain + b"more")):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(bad)))


def test_archives_with_other_digests_are_read():
    plain = gzip.decompress(warc.format_record(1, "u", b"hello", 5, "0" * 64, None))
    ours = b"WARC-Payload-Digest: sha256:" + b"0" * 64 + b"\r\n"
    right = base64.b32encode(hashlib.sha1(b"hello").digest())
    for line in (b"", b"WARC-Payload-Digest: sha1:" + right + b"\r\n", b"WARC-Payload-Digest: md5:" + hashlib.md5(b"hello").hexdigest().encode() + b"\r\n"):
        assert [r.payload for r in warc.read_records(io.BytesIO(gzip.compress(plain.replace(ours, line))))] == [b"hello"]
    wrong = plain.replace(ours, b"WARC-Payload-Digest: sha1:" + right[::-1] + b"\r\n")
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(wrong))))


def test_languages_are_told_apart(spark):
    # Two invented languages with different letters.
    rows = [(i, prose(i, 30, ("abcdefg", "mnopqrs")[i % 2]), "xy"[i % 2]) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(docs.where("doc_id < 40"))
    found = language_id.classify(docs.where("doc_id >= 40"), model)
    assert found.where("lang = lang_pred and score between 0.5 and 1").count() == 40
    odd = language_id.classify(documents(spark, [None, "", "12 !?", "abc"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in odd] == [True, True, True, False]


def test_a_stage_keeps_columns_named_like_those_of_the_model(spark):
    rows = [(i, prose(i, 30), "x", i / 2, "own") for i in range(4)] + [(4, "12", "x", 2.0, "own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double, lang_pred string")
    kept = known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows[:4]


def test_texts_stay_when_no_language_is_labelled(spark):
    rows = [(i, t, None) for i, t in enumerate([None, "", "12 !?", "abc", "日本語", prose(1, 30)])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r["doc_id"] for r in known_language(spark, docs, "").collect()) == [3, 4, 5]


def test_texts_are_encoded_before_the_stage_returns(spark, capsys):
    found = piece_sequences(spark, documents(spark, ODD), "")
    found.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert found.where("lossless").count() == len(ODD)


def test_grades_follow_held_out_labels(spark):
    # Invented marks stand for poor and bad texts.
    mark = ["awful words", "dull words", ""]
    rows = [(i, f"{prose(i, 40)} {mark[i % 3]}", i % 3) for i in range(1800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, grade int")
    model = ordinal_quality.train(docs.where("doc_id < 1500"), docs.where("doc_id < 1500").select("doc_id", "grade"))
    found = ordinal_quality.grade(docs.where("doc_id >= 1500"), model)
    assert found.where(F.abs(F.col("expected_grade") - F.col("grade")) < 0.5).count() >= 285
    assert found.where((F.col("top_probability") >= 0.5) == (F.col("grade") == 2)).count() >= 285
    assert ordinal_quality.grade(documents(spark, ODD), model).where("expected_grade between 0 and 2").count() == len(ODD)


def test_vocabularies_come_from_the_named_folder():
    assert vocabulary_file("byte_bpe_50k.json") == vocabulary_file("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])
