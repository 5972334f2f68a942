import pytest

from keyline.operators import aggregates as agg
from keyline.operators.parsing import explode_tokens

from .conftest import lines_df, rows

F1_LINES = ["hello\tyou", "hello\thello", "othello", "Hello\tme", "two words", "a\t\tb", "a\t\t", "", "\t\t"]
F1_COUNTS = [("", 2), ("Hello", 1), ("a", 2), ("b", 1), ("hello", 3), ("me", 1),
             ("othello", 1), ("two words", 1), ("you", 1)]


def test_word_count_fixture(spark):
    got = agg.word_count(lines_df(spark, F1_LINES)).orderBy("word").collect()
    assert [tuple(r) for r in got] == F1_COUNTS


def test_lines_containing_counts_lines_not_occurrences(spark):
    got = agg.count_lines_containing(lines_df(spark, F1_LINES), ["hello", "ello", "a", "absent"])
    assert [tuple(r) for r in got.collect()] == [("hello", 3), ("ello", 4), ("a", 2), ("absent", 0)]


def test_word_tokens_positions(spark):
    df = spark.createDataFrame([("f", 1, "a\t\tb\t"), ("f", 2, ""), ("f", 3, "\t")],
                               "path string, line_no long, line string")
    got = rows(explode_tokens(df, keep=["path", "line_no"], position="pos"))
    assert got == [("f", 1, 0, "a"), ("f", 1, 1, ""), ("f", 1, 2, "b"), ("f", 2, 0, "")]


def test_word_count_per_file_and_hello_lines(spark):
    df = spark.createDataFrame([("x", "hello\ta"), ("x", "a"), ("y", "Hello")], "path string, line string")
    assert rows(agg.word_count(df, by=["path"])) == [("x", "a", 2), ("x", "hello", 1), ("y", "Hello", 1)]
    assert rows(agg.lines_per_group(df, "path")) == [("x", 2, 1), ("y", 1, 0)]


def test_space_separated_word_count(spark):
    got = rows(agg.word_count(lines_df(spark, ["a  b", "a\tb ", "   ", ""]), sep=" "))
    assert got == [("", 2), ("a", 1), ("a\tb", 1), ("b", 1)]


def test_observe_several_terms_and_repeated_lines(spark):
    observed, observation = agg.observe_terms(lines_df(spark, F1_LINES), ["hello", "ello", "absent"])
    agg.word_count(observed).collect()
    assert observation.get == {"hello": 3, "ello": 4, "absent": 0}
    got = rows(agg.repeated_lines(lines_df(spark, ["a", "b", "a", "", "", "a", "A"])))
    assert got == [("", 2), ("a", 3)]
