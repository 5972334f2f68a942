"""Randomised checks of the parsers against plain-Python statements of the same rules."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyline.functions import tab_fields, ws_tokens
from keyline.operators import aggregates as agg
from keyline.operators import joins
from keyline.operators.parsing import classify_records, parse_edges

from .conftest import lines_df

# Small alphabets so separators, digits, blanks and look-alikes collide often.
# Pieces include a composed and a decomposed e-acute and a no-break space.
PIECES = ["a", "b", "\t", " ", "1", "0", "\u00e9", "e\u0301", "\u00a0", "\f", "+"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
LINES = st.lists(TEXT, min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_fields(line, sep="\t"):
    parts = line.split(sep)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if parts == [""] and line != "" else parts


def py_tokens(line):
    return re.findall(r"[^ \t\n\r\f]+", line)


def py_classify(line):
    if "factoryname" in line or "addressed" in line:
        return None
    tokens = py_tokens(line)
    ids = [i for i, t in enumerate(tokens) if t[:1].isascii() and t[:1].isdigit()]
    if not ids:
        return None
    last = ids[-1]
    names = [t for t in tokens if not (t[:1].isascii() and t[:1].isdigit())]
    side = "factory" if any(i < last for i in range(len(tokens)) if i not in ids) else "address"
    return side, tokens[last], " ".join(names)


@SETTINGS
@given(LINES)
def test_fields_and_tokens(spark, lines):
    got = lines_df(spark, lines).select(tab_fields("line").alias("f"), ws_tokens("line").alias("t")).collect()
    assert [r.f for r in got] == [py_fields(x) for x in lines]
    assert [r.t for r in got] == [py_tokens(x) for x in lines]


@SETTINGS
@given(LINES)
def test_word_count_matches_counter(spark, lines):
    expected = Counter(w for x in lines for w in py_fields(x))
    got = {r.word: r["count"] for r in agg.word_count(lines_df(spark, lines)).collect()}
    assert got == dict(expected)


@SETTINGS
@given(LINES)
def test_classify_matches_rules(spark, lines):
    expected = Counter(filter(None, (py_classify(x) for x in lines)))
    got = Counter(tuple(r) for r in classify_records(lines_df(spark, lines)).collect())
    assert got == expected


EDGE_NAMES = st.sampled_from(["a", "b", "c", "d", "a+b", "\u00e9", "e\u0301"])


@SETTINGS
@given(st.lists(st.tuples(EDGE_NAMES, EDGE_NAMES), min_size=1, max_size=30))
def test_two_hop_matches_nested_loops(spark, edges):
    lines = [f" {c} \t{p}" for c, p in edges]
    expected = Counter((a, d) for a, b in edges for c, d in edges if b == c)
    got = Counter(tuple(r) for r in joins.two_hop(parse_edges(lines_df(spark, lines), "whitespace"),
                                                  share=0.02).collect())
    assert got == expected
