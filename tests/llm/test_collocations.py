"""Phrase mining against a brute-force count, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyline.llm import collocations


def brute_force(documents, least, covered, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in documents:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        kept = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(100 * f[t] >= covered * a for t in f if len(t) == 3 and f[t] >= least
                                        and phrase in (t[:2], t[1:])):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), a, l, r, score))
        for rank, (_, _, phrase, a, l, r, score) in enumerate(sorted(kept)[:most], 1):
            out.append((lang, rank, phrase.decode(), a, l, r, totals[lang], score))
    return sorted(out)


@pytest.mark.parametrize("tile_share", [None, 1 / 64])
def test_phrases_match_brute_force(spark, monkeypatch, tile_share):
    if tile_share:  # small tiles, so that common pairs are counted densely
        monkeypatch.setattr(collocations, "TILE", 8)
        monkeypatch.setattr(collocations, "RANKED", 64)
        monkeypatch.setattr(collocations, "DENSE", 1)
    draw = random.Random(11)
    words = ["The", "the", "new", "york", "times", "é\U0001f600", "a\x00b", "of", "course", "-", *[f"w{i}" for i in range(90)]]
    text = lambda: "".join(draw.choice(words[:10] if draw.random() < 0.6 else words)
                           + draw.choice([" ", " ", " ", "\t ", ", ", "\n", "."]) for _ in range(draw.randint(0, 120)))
    documents = [(text(), draw.choice(["en", "en", "de", None, "und"])) for _ in range(150)]
    documents += [(None, "en"), ("", "fr"), (" \n", None)] + [("new york times. " * 4_000, "de")] + documents[:5]
    table = spark.createDataFrame([(*d, 1, "x") for d in documents], "text string, lang string, n long, word string")
    found = collocations.mine_collocations(table.repartition(3), least=4, most=40)
    assert sorted(map(tuple, found.collect())) == brute_force(documents, 4, 50, 40)


def test_dense_and_sparse_counts_agree():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 63, 3000, np.uint64)
    first, second = (keys[np.minimum(rng.geometric(0.003, 400_000), 2999)] for _ in range(2))
    order = np.argsort(keys[:2500])
    units = collocations.Frequent(keys[:2500][order], order, np.zeros(0, np.uint8))
    found = {}
    for x, y, n in collocations.count_pairs(first, second, units, units):
        found |= dict(zip(zip(x.tolist(), y.tolist()), n.tolist()))
    assert found == Counter(zip(first.tolist(), second.tolist()))


def test_no_texts(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
