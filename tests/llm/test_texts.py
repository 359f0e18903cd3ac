"""Near duplicates, repeated passages and sketches against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from pricewake.llm import near_text, repeats, sketches

DOCS = "doc_id long, text string, source string, kept boolean"


def made_up_docs(seed: int, n: int) -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice((5, 40, 120)))) for _ in range(n)]
    passage = " ".join(rng.choices(words, k=60))
    for i in range(n // 2):
        base = rng.choice(texts).split(" ")
        for _ in range(rng.choice((0, 1, 2, 8))):
            base[rng.randrange(len(base))] = rng.choice(words)
        texts.append(" ".join(base) + rng.choice(("", f". {passage}\n")))
    texts += [None, "", "  \t", "one", "One", "ab " * 300, "x" * 700, texts[0].upper()]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, "no id", None, None)]


def word_pairs(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset([tuple(words)] if words else [])


def test_near_duplicates_match_brute_force(spark):
    rows = made_up_docs(1, 60)
    got = near_text.near_duplicates(spark.createDataFrame(rows, DOCS), words=2).collect()
    sets = {i: word_pairs(t) for i, t, *_ in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    assert len(got) == len(rows)
    for r in got:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (
                len(sets[r["doc_id"]]), group[r["doc_id"]], group[r["doc_id"]] == r["doc_id"])
    left = near_text.without_near_duplicates(spark.createDataFrame(rows, DOCS), words=2)
    assert left.columns == ["doc_id", "text", "source", "kept"]
    assert sorted(r["doc_id"] for r in left.collect() if r["doc_id"] is not None) == sorted(i for i in group if group[i] == i)


@pytest.mark.parametrize("index_bytes", [repeats.INDEX_BYTES, 500])
def test_repeated_passages_match_brute_force(spark, index_bytes):
    rows = made_up_docs(2, 40)
    data = [(t or "").encode() for _, t, *_ in rows]
    starts = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    want = Counter()
    for (doc, *_), d in zip(rows, data):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            gone[i:i + 200] |= starts[d[i:i + 200]] > 1
        kept = bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])
        want[doc, kept, int((np.diff(gone.astype(int), prepend=0) == 1).sum())] += 1
    got = repeats.without_repeats(spark.createDataFrame(rows, DOCS).select("doc_id", "text"), index_bytes).collect()
    assert Counter((r["doc_id"], bytes(r["kept"]), r["n_spans"]) for r in got) == want


def test_run_index_finds_matches_in_runs():
    rng = random.Random(4)
    common = bytes(rng.choices(range(256), k=260))
    index = repeats.RunIndex([b"a" * 450, common + b"x", b"yz" + common])
    found = set(index.repeated().tolist())
    assert found == {*range(251), *(451 + i for i in range(61)), *(451 + 262 + 2 + i for i in range(61))}


def test_sketches_match_sets_and_retry_when_too_narrow(spark):
    rng = random.Random(5)
    rows = [(str(i), [rng.randrange(30) for _ in range(rng.choice((0, 3, 20)))],
             [rng.randrange(30) for _ in range(rng.choice((0, 3, 20)))]) for i in range(40)]
    rows = [(k, sorted(set(a)), sorted(set(b))) for k, a, b in rows]
    pairs = spark.createDataFrame(rows, "pair string, a array<long>, b array<long>")
    from pyspark.sql import functions as F
    got = {r["pair"]: r["likeness"] for r in sketches.likeness(pairs, F.lit(-5)).collect()}
    for key, a, b in rows:
        both = set(a) | set(b)
        assert got[key] == pytest.approx(len(set(a) & set(b)) / len(both) if both else 1.0)


def test_edits_take_the_next_documents_start(spark):
    rows = [(3, "One. Two. Three.", None, None), (7, "Four five six seven.\nEight.", None, None), (5, None, None, None),
            (9, "", None, None), (3, "One. Two. Three.", None, None)]
    got = sketches.compare_edits(spark.createDataFrame(rows, DOCS)).collect()
    texts = {9: "", 7: rows[1][1], 5: "", 3: rows[0][1]}
    follows = {9: 7, 7: 5, 5: 3, 3: 9}
    assert sorted(r["doc_id"] for r in got) == [3, 3, 5, 7, 9]
    for r in got:
        own, lent = texts[r["doc_id"]], len(texts[r["doc_id"]]) // 3
        edited = own[:len(own) - lent] + texts[follows[r["doc_id"]]][:lent]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert len({r["fingerprint"] for r in got if r["doc_id"] in (5, 9)}) == 1


def test_edits_leave_most_of_texts_without_sentences(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=600)), "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(3000)),
             "\t".join(rng.choices(words, k=600)), "".join(rng.choices("0123456789abcdef", k=3000)), "ab" * 3000]
    got = sketches.compare_edits(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)).collect()
    assert len(got) == len(texts)
    for r in got:  # two thirds stay and one third is replaced: half of all parts are common
        # The last text repeats itself, and repeated parts count once.
        assert r["near_edited"] > (0.35 if r["doc_id"] < 4 else 0), r["doc_id"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_text.near_duplicates(none).count() == 0
    assert repeats.removal_report(none).count() == 0
    assert sketches.compare_edits(none).count() == 0


def test_strangers_in_a_bucket_are_not_compared_in_pairs(spark, monkeypatch):
    """Invented texts: 60 that share a core, and more near copies of another text with part of that core."""
    r = random.Random(1)
    word = lambda: "%08x" % r.getrandbits(32)
    core, other = [word() for _ in range(40)], [word() for _ in range(30)]
    rows = [(i, " ".join(core + [word() for _ in range(14)]), None, None) for i in range(60)]
    rows += [(1000 + i, " ".join(core[:28] + other + [word()]), None, None) for i in range(180)]
    compared, confirm = [], near_text.confirm
    monkeypatch.setattr(near_text, "confirm", lambda docs, classes, pairs, *more: (
        compared.append(pairs.count()), confirm(docs, classes, pairs, *more))[1])
    got = near_text.near_duplicates(spark.createDataFrame(rows, DOCS), words=2).collect()
    assert {r["component_id"] for r in got} == {*range(60), 1000}
    assert sum(compared) < 3 * len(rows)
