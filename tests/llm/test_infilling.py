"""Fill-in-the-middle examples against tokens listed by a regular expression."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from pricewake.llm import infilling

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    tokens = TOKEN.findall(text)
    draws = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    low, high = sorted(d % (len(tokens) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    if draws[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_listed_tokens(spark):
    rng = random.Random(13)
    texts = ["", None, " ", "\n\t ", "a", " a", "a ", "see <P> here", "a<", "\x1c\x85\xa0 🙂 é", "x" * 70_000, "ab \r\n" * 30_000,
             *("".join(rng.choice("ab é🙂<>PSM \n\x0b\x1f") for _ in range(rng.randint(1, 200))) for _ in range(400))]
    rows = [(i, t, "extra", i) for i, t in enumerate(texts)] + [(14, "a b c", "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Form string, `a b` long")
    got = infilling.fill_in_middle(docs).withColumn("back", infilling.restored()).collect()
    assert len(got) == len(rows) and {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r[c] for c in infilling.ADDED) == expected(r["doc_id"], r["text"] or "")
        assert r["back"] == (r["text"] or "")
    digests = infilling.example_digests(docs)
    assert digests.filter(F.col("restored_sha256").isNull()).count() == 0
    assert infilling.example_digests(docs.limit(0)).count() == 0


def test_wavelet_matrix_counts():
    rng = random.Random(14)
    symbols = [rng.randrange(8) for _ in range(300)]
    matrix = infilling.WaveletMatrix(infilling.np.array(symbols), 3)
    for symbol in range(8):
        assert [matrix.rank(symbol, i) for i in range(301)] == [symbols[:i].count(symbol) for i in range(301)]
        places = [i + 1 for i, s in enumerate(symbols) if s == symbol]
        assert [matrix.after(symbol, k + 1) for k in range(len(places))] == places
