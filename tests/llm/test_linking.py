"""Similarity joins against brute force on small rows."""

import random
import re

import numpy as np
import pytest

from keyline.llm import jaccard
from keyline.llm.components import connected_components
from keyline.llm.embeddings import near_duplicates
from keyline.llm.jaccard import jaccard_components

DOCUMENTS = "doc_id long, text string, node string, size long"


def groups(links, ids):
    """The smallest id in reach of each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text, words):
    found = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    runs = {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}
    return runs or ({tuple(found)} if found else set())


def varied_texts(seed):
    """Made-up texts: originals of many lengths, copies with some words changed, odd rows."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n ", "One two", "one TWO", "one", "a b c", " x y"]
    for _ in range(25):
        base = draw.choices(words, k=draw.choice([4, 9, 12, 30, 80, 300]))
        for _ in range(draw.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(draw.choice([" ", "\n"]).join(copy))
    return texts


@pytest.mark.parametrize("words, percent, task_grams", [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 80, 300)])
def test_jaccard_equals_brute_force(spark, words, percent, task_grams):
    texts = varied_texts(words * percent)
    rows = [(i, t, "other", 5) for i, t in enumerate(texts)]
    sets = [shingles(t, words) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    expected = groups(links, range(len(texts)))
    got = jaccard_components(spark.createDataFrame(rows, DOCUMENTS), words=words, percent=percent,
                             task_grams=task_grams).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), expected[i]) for i in expected}


def test_jaccard_of_repeated_rows_and_no_rows(spark):
    twice = spark.createDataFrame([(1, "a b c d", "", 0)] * 2 + [(1, "x y z", "", 0)], DOCUMENTS)
    assert sorted(map(tuple, jaccard_components(twice, words=3).collect())) == [(1, 1, 1), (1, 2, 1), (1, 2, 1)]
    assert jaccard_components(twice.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (60, 50)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(41)}, 50: 50, 60: 50}


def test_embeddings_against_brute_force(spark):
    random_ = np.random.default_rng(3)
    base = random_.standard_normal((60, 32))
    vectors = [(v + random_.standard_normal(32) * n).astype(np.float32).tolist()
               for v in base for n in (0, 0.1, 0.3, 0.4)]
    vectors += [vectors[0]] * 5
    rows = [(i, v, i % 7 % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [None] + [1.0] * 31, 1), (903, vectors[0], None),
           (904, [float("nan")] * 32, 1), (905, [1.0, 2.0], 1), (906, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    units = np.array(vectors, dtype=np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if rows[i][2] == rows[j][2] and units[i] @ units[j] >= 0.93]
    got = {r.vec_id: r for r in near_duplicates(table, block_rows=40, cell_rows=64).collect()}
    assert len(got) == len(rows) + len(odd)
    true = np.bincount(np.array(links).ravel(), minlength=len(rows))
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= true).all() and found.sum() >= 0.95 * true.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
    assert got[906].component_id == 905 and got[905].n_links == 1
    assert near_duplicates(table.limit(0)).count() == 0


def test_embeddings_of_several_lengths(spark):
    draw = np.random.default_rng(4)
    rows = []
    for length, pairs in ((16, 40), (8, 15), (3, 1)):
        for vector in draw.standard_normal((pairs, length)):
            near = vector + draw.standard_normal(length) * 0.01
            rows += [(len(rows), vector.tolist(), "x"), (len(rows) + 1, near.tolist(), "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = {r.vec_id: r.component_id for r in near_duplicates(table).collect()}
    assert all(found[i] == found[i + 1] for i in range(0, len(rows), 2))


def test_small_sets_link_only_when_equal(spark):
    # Nine of ten runs in common is the first size at which unequal sets reach 90 percent.
    words = [f"w{i}" for i in range(12)]
    texts = [" ".join(words[:n]) for n in (12, 11, 10, 9, 11)]
    found = jaccard_components(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], DOCUMENTS),
                               words=3, percent=90)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == [0, 0, 2, 3, 0]


def test_unlike_texts_with_a_common_phrase_form_no_group(spark):
    # Made-up texts: each shares one phrase with the next, and every twentieth has a close copy.
    texts = [" ".join([f"p{i} q{i} r{i}", *[f"w{i}x{k}" for k in range(50)], f"p{i + 1} q{i + 1} r{i + 1}"])
             for i in range(200)]
    texts += [f"{t} more" for t in texts[::20]]
    documents = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], DOCUMENTS)
    table = jaccard.gram_table(documents, "doc_id", "text", 3, 90).cache()
    met = jaccard.met_sets(jaccard.index_lists(table, 90), table.select("node", "bits"), 90)
    groups_met = connected_components(met).groupBy("component").count().collect()
    assert sorted(r["count"] for r in groups_met) == [2] * 10


def test_bit_patterns_never_part_similar_sets(spark, monkeypatch):
    draw = np.random.default_rng(5)
    base = draw.integers(0, 2 ** 63, 70).astype(np.uint64)
    sets = [np.unique(np.append(base[draw.permutation(70)[:draw.integers(55, 71)]], draw.integers(0, 99, k % 4)
                                .astype(np.uint64))) for k in range(60)]
    sets += [draw.integers(0, 2 ** 63, 66).astype(np.uint64) for _ in range(20)]
    for lists in (np.zeros(80, np.int64), np.arange(80) // 8):
        a, b = jaccard.near_pairs(lists, np.array([len(s) for s in sets]), [jaccard.parity_bits(s) for s in sets], 80)
        reach = groups(list(zip(a.tolist(), b.tolist())), range(80))
        for i in range(80):
            for j in range(i):
                same = len(np.intersect1d(sets[i], sets[j]))
                if lists[i] == lists[j] and 100 * same >= 80 * (len(sets[i]) + len(sets[j]) - same):
                    assert reach[i] == reach[j]
        assert [reach[i] for i in range(60, 80)] == list(range(60, 80))
    # Blocks that are too large to compare form groups as a whole, and lose nothing.
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 3)
    test_jaccard_equals_brute_force(spark, 3, 80, 2_000_000)
