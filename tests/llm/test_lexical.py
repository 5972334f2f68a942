"""Ranked search against scores computed term by term, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from keyline.llm import lexical


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(documents, queries, k):
    counted = [(i, Counter(terms(t))) for i, t in documents]
    n_documents = sum(bool(c) for _, c in counted)
    length = sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c in counted:
            m = 100 - 50 + (50 * sum(c.values()) * n_documents) // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("small", [False, True])
def test_ranks_match_brute_force(spark, monkeypatch, small):
    if small:  # few cells, so that bounds are loose, and several blocks of documents and queries
        for name, value in (("SKETCH_CELLS", 8), ("BLOCK", 16), ("STEP", 4), ("QUERY_BLOCK", 7)):
            monkeypatch.setattr(lexical, name, value)
    draw = random.Random(2)
    words = ["The", "the", "É", "é\U0001f600", "x1", "a_b", "it's", "\x00", *[f"w{i}" for i in range(120)]]
    text = lambda low, high: " ".join(words[min(int(draw.expovariate(0.03)), len(words) - 1)]
                                      for _ in range(draw.randint(low, high)))
    documents = [(i, text(0, 60)) for i in range(300)]
    documents += [(900, None), (901, ""), (902, "w1 " * 50_000), (None, "w5 w6"), *[(i + 1000, t) for i, t in documents[:40]]]
    documents += documents[:3]
    queries = [(i, text(1, 12)) for i in range(15)] + [(50, None), (51, "absent"), (None, "w5 w5 W6"), (1, "w9")]
    found = lexical.search_documents(
        spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score long").repartition(3),
        spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank long"), k=10)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(documents, queries, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search_documents(none, one).count() == 0
    assert lexical.search_documents(one.toDF("doc_id", "text"), one.limit(0)).count() == 0
