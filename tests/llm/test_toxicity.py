"""Toxicity scores on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from pricewake.llm import toxicity

# The words are invented; those that start like RUDE stand for insults.
RUDE = ("blorgh", "zwickfot", "grumvul")


def made_up(rng: random.Random, words: list[str], toxic: bool) -> str:
    text = rng.choices(words, k=rng.randint(40, 300))
    if toxic:
        for at in rng.sample(range(len(text)), 4):
            text[at] = rng.choice(RUDE) + rng.choice(("", "en", "a", "ish"))
    return " ".join(text)


def test_scores_hold_on_unseen_texts(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    rows = [(i, made_up(rng, words, i % 4 == 0), "x") for i in range(1600)]
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, "Blorghen! " * 3, "x"), (2003, "a" * 300_000, "x"), (None, "grumvul", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Score string")
    ratings = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1600)] + [(None, 1), (2000, 0), (7, None), (9999, 1)],
                                    "doc_id long, toxic int")
    got = toxicity.held_out_scores(docs, ratings).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and (r["doc_id"] or 9999) < 1600]
    assert len(held) > 200
    assert np.mean([r["predicted"] == (r["doc_id"] % 4 == 0) for r in held]) > 0.95
    score = {r["doc_id"]: r["score"] for r in got}
    assert score[2000] == score[2001] < 0.5


def test_without_lessons_all_scores_are_the_toxic_share(spark):
    docs = spark.createDataFrame([(i, "a few words", i) for i in range(4)], "doc_id long, text string, n long")
    one_kind = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, one_kind)
    assert [r["score"] for r in toxicity.scores(docs, model).collect()] == [1.0] * 4
    assert toxicity.scores(docs, toxicity.train(docs, one_kind.limit(0))).filter("score = 0").count() == 4
    assert toxicity.scores(docs.limit(0), model).columns == ["doc_id", "text", "n", "score", "predicted"]
