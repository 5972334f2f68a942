import pytest

from keyline.functions import has_hidden_segment, lines_of, strict_int, strict_long, tab_fields, ws_tokens
from keyline.functions.text import fields

from .conftest import lines_df


def _eval(spark, lines, expr):
    return [r[0] for r in lines_df(spark, lines).select(expr).collect()]


def test_tab_fields_drop_trailing_empty_fields_only(spark):
    got = _eval(spark, ["a\tb", "a\t\tb", "a\t\t", "", "\t\t", "\ta", " \t "], tab_fields("line"))
    assert got == [["a", "b"], ["a", "", "b"], ["a"], [""], [], ["", "a"], [" ", " "]]


def test_fields_with_space_separator_keep_tabs(spark):
    got = _eval(spark, ["a  b", "a\tb c ", "   "], fields("line", " "))
    assert got == [["a", "", "b"], ["a\tb", "c"], []]


def test_ws_tokens_split_on_blank_runs_only(spark):
    # A no-break space and a plus sign belong to names.
    got = _eval(spark, ["  A+B   P ", "x y\tz", "a\x0bb c"], ws_tokens("line"))
    assert got == [["A+B", "P"], ["x y", "z"], ["a\x0bb", "c"]]


def test_strict_int_accepts_signs_and_leading_zeros(spark):
    assert _eval(spark, ["02", "+9", "-7", "2147483647"], strict_int("line")) == [2, 9, -7, 2147483647]


@pytest.mark.parametrize("bad", [" 2", "2 ", "2.0", "x", "", "2147483648", "２"])
def test_strict_int_rejects_other_text(spark, bad):
    with pytest.raises(Exception):
        lines_df(spark, [bad]).select(strict_int("line")).collect()


def test_strict_long_range(spark):
    assert _eval(spark, ["9223372036854775807"], strict_long("line")) == [9223372036854775807]
    with pytest.raises(Exception):
        lines_df(spark, ["9223372036854775808"]).select(strict_long("line")).collect()


def test_lines_of_keeps_empty_pieces_and_cr(spark):
    assert _eval(spark, ["a\r\nb\n\nc\n"], lines_of("line")) == [["a\r", "b", "", "c", ""]]


def test_hidden_segments(spark):
    got = _eval(spark, ["a/b.txt", "_x/b.txt", "a/.b", "a/b_c/d", "a/_b/c"], has_hidden_segment("line"))
    assert got == [False, True, True, False, True]
