"""Tokens, personal data, mixing, grades, URLs, archives and vectors on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from pricewake.llm import bpe, mixing, near_vectors, personal, quality, queries, url_trust, warc

DOCS = "doc_id long, text string, source string, ids string"


def test_tokens_equal_the_library(spark):
    vocabulary = queries.vocabulary()
    tokens = [bytes(vocabulary.bytes[e - n:e]) for e, n in zip(vocabulary.ends, vocabulary.lengths)]
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens) if t},
                                special_tokens={})
    rng = random.Random(1)
    texts = ["it's I'LL  be\n\n  there", "a" * 4000, "\x1c \x85 x\r\n", "<|endoftext|>", "漢字🙂 ñandú ½", "", None,
             *("".join(rng.choice("ab é漢1.\n ") for _ in range(300)) for _ in range(50))]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS).drop("ids")
    coded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert coded.columns == ["doc_id", "text", "source", "ids", "decoded"]
    for r in coded.collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "")
    assert bpe.round_trip(docs.limit(0), vocabulary).count() == 0


def test_personal_data_by_form_and_context(spark):
    # Invented data; the keys and passwords open nothing.
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(6)]
    texts = [f"say password={k} now" for k in keys] + [
        "then password=open-sesame, yes", "version: 2.0.1-beta and colour: turquoise", "a@b@c.de x@y.com_z@w.org",
        "ip 1.2.3.4 300.1.1.1 card 4111 1111 1111 1111 or 4111111111111112 call +1 (212) 555-0100.", "@" * 9 + "9" * 5000, "", None]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r for r in personal.find_spans(docs).collect()}
    assert got[6]["spans"] == "secret:14:25" and got[7]["spans"] == ""
    assert got[8]["spans"] == "email:2:8,email:9:16,email:16:24" and got[8]["n_email"] == 3
    assert got[9]["spans"] == "ip:3:10,card:26:45,phone:71:88"
    assert got[11]["base_sha256"] == got[12]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    clean = {r["doc_id"]: r["text"] for r in personal.redact(docs).collect()}
    assert clean[6] == "then password=<SECRET>, yes" and clean[12] is None and clean[8] == "a@<EMAIL> <EMAIL><EMAIL>"


def test_personal_data_next_to_words_and_quoted_names(spark):
    # Invented data; the keys, numbers and passwords open nothing.
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(6)]
    texts = [f'my passport number {k} is here, {{"password": "{k[::-1]}"}}' for k in keys] + [
        "Her passport number X123456, said the clerk", '{"password": "open-sesame"}', "the passport number printed inside",
        "see the 7654321 of the year 2019"]
    texts += [f"ask the {i}.{i}.{i}.{i} or the {w} one" for i, w in enumerate("red blue green grey pink black white".split())]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["spans"] for r in personal.find_spans(docs).collect()}
    assert (got[6], got[7], got[8], got[9]) == ("secret:20:27", "secret:14:25", "", "")
    clean = {r["doc_id"]: r["text"] for r in personal.redact(docs).collect()}
    assert clean[6] == "Her passport number <SECRET>, said the clerk"


def test_mix_meets_capped_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(("a", "a", "a", "b", "c", None)), None) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (5000, None, "d", None)], DOCS)
    got = mixing.mix_sizes(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken"))
    got = {r["source"]: r for r in got.filter("size > 0").collect()}
    total = sum(r["size"] for r in got.values())
    assert sum(r["target"] for r in got.values()) == pytest.approx(1.5 * total)
    for r in got.values():
        assert r["target"] <= 2 * r["size"] + 1e-6 and abs(r["taken"] - r["target"]) <= 30
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count())).first()[0] == sum(r["taken"] for r in got.values())
    assert mixing.mix_sizes(docs.limit(0)).count() == 0


def test_grades_hold_on_unseen_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(500)]

    def made_up(grade: int) -> str:
        text = rng.choices(words, k=rng.randint(20, 200))
        if grade == 0:
            text[3] = "rude"
        return " ".join(w + "###" if grade == 1 else w for w in text)

    rows = [(i, made_up(i % 3), None, None) for i in range(900)]
    docs = spark.createDataFrame([*rows, (901, None, None, None), (902, "", None, None)], DOCS)
    ratings = spark.createDataFrame([(i, i % 3) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, grade int")
    got = quality.select_good(docs, ratings).filter("doc_id between 600 and 899").collect()
    assert np.mean([r["kept"] == (r["doc_id"] % 3 == 2) for r in got]) > 0.97
    assert quality.select_good(docs, ratings.limit(0)).count() == 902


def test_shapes_cover_whole_tokens():
    hashes = quality.TokenHashes()
    assert hashes[b"-a" * 40 + b"9"][1] != hashes[b"-a" * 40 + b"Z"][1]
    assert hashes[b"a" * 90 + b"9"][1] == hashes[b"b" * 70 + b"12"][1]


def test_urls_by_rule_and_trust(spark):
    rules = (url_trust.Rule("good.com/", "allow"), url_trust.Rule("good.com/ads/", "block"), url_trust.Rule("bad.com/", "block"))
    link = '<a href="http://{}/x">x</a>'
    rows = [(1, "http://GOOD.com/a?q", link.format("friend.org")), (2, "http://x.good.com/ads/1", None), (3, "http://bad.com/a", ""),
            (4, "https://friend.org#top", ""), (5, "http://shady.org/", link.format("bad.com")), (6, None, None), (7, "no url", "")]
    got = {r["page_id"]: r for r in url_trust.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [got[i]["verdict"] for i in range(1, 8)] == ["allow", "block", "block", "allow", "block", "allow", "allow"]
    assert (got[1]["host"], got[1]["path"], got[4]["path"], got[6]["host"], got[7]["path"]) == ("good.com", "/a", "", "", "")
    assert got[2]["rule"] == "good.com/ads/" and got[4]["trust"] > 0 and got[5]["distrust"] > 0


def test_links_without_a_scheme_carry_distrust(spark):
    rows = [(1, "http://bad.com/a", ""), (2, "http://shady.org/", '<a href="//bad.com/x">x</a> <a href="/own//path">y</a>')]
    got = {r["page_id"]: r for r in url_trust.judge_urls(spark.createDataFrame(
        rows, "page_id long, url string, html string"), (url_trust.Rule("bad.com/", "block"),)).collect()}
    assert got[2]["verdict"] == "block" and got[2]["distrust"] > 0


def test_archives_round_trip_in_chunks(spark, tmp_path):
    rows = [(1, "http://a/", "x" * 150), (2, "http://b/", "x" * 150), (3, None, "é\r\n\r\nWARC/1.0\r\nWARC-Type: no\r\n" * 40),
            (4, "http://a/\r\nb: c", None), (5, "u", "short"), (6, "u", "short"), (1, "http://a/", "x" * 150)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = os.path.join(tmp_path, "archives")
    warc.write_archives(pages, path, chunk_chars=64)
    got = warc.read_archives(spark, path).collect()
    assert len(got) == len(rows)
    payload = {i: (h or "").encode() for i, _, h in rows}
    for r in got:
        data = payload[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if r["page_id"] == 2 else ("response", None))


def test_pages_that_hold_the_record_mark_come_back_whole(spark, tmp_path):
    mark = "WARC/1.0"
    rows = [(1, f"http://a/{mark}", "x"), (2, "http://b/", f"see {mark}"), (3, "http://c/", "y" * 24 + mark + "z" * 90), (4, mark, mark * 20)]
    path = os.path.join(tmp_path, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, chunk_chars=32)
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in warc.read_archives(spark, path).collect()}
    assert got == {i: (len(h), hashlib.sha256(h.encode()).hexdigest()) for i, _, h in rows}


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 40)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 32)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(150, 8))
    x = np.concatenate([x, x[:60] + rng.normal(size=(60, 8)) * 0.25, x[:5] * 3, np.tile(x[7], (20, 1))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None, 1.0])]
    got = {r["vec_id"]: r for r in near_vectors.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = near_vectors.least_members(len(x), *np.nonzero(linked))
    for i in range(len(x)):
        assert (got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum() - 1, group[i])
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 904))
