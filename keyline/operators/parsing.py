"""Turning raw lines into typed rows.

Every parser is a projection over a ``line`` column. Malformed input fails the job through
``raise_error`` inside the projection, so the check runs where the data is read, in parallel,
and nothing is collected. Spark prunes columns that a plan does not read, so every typed
output column is derived from one array that is only produced once the whole record has
passed its checks: reading any one column validates the entire line.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.functions.text import INTEGER_TEXT, fields, ws_tokens

# Field positions of an access-log line: 1 is the subscriber phone, 6-9 the four counters.
TRAFFIC_FIELDS = {"phone": (1, "string"), "t1": (6, "bigint"), "t2": (7, "bigint"),
                  "t3": (8, "bigint"), "t4": (9, "bigint")}
TRAFFIC_MIN_FIELDS = 10

# Field positions of an integer pair line.
PAIR_FIELDS = {"k": (0, "int"), "v": (1, "int")}

# Epoch milliseconds that a timestamp can hold (microseconds in 64 bits).
MAX_MILLIS = (2 ** 63 - 1) // 1000


def parse_fields(lines: DataFrame, spec: Mapping[str, tuple[int, str]], *,
                 line_col: str = "line", sep: str = "\t", min_fields: int | None = None,
                 keep: Iterable[str] = ()) -> DataFrame:
    """Pick and type fields by position; other fields are ignored.

    ``spec`` maps an output name to ``(index, type)`` where type is ``string``, ``int``,
    ``bigint`` or ``millis`` (a bigint of epoch milliseconds that a timestamp can hold). A line with fewer than ``min_fields`` fields (by default one more than the
    largest index) or a number that is not ``[+-]digits`` within range fails the job.
    The whole record is checked by every output column, so the check holds even when a
    later projection reads only some of them.
    ``keep`` lists input columns passed through unchanged.
    """
    needed = min_fields if min_fields is not None else max(i for i, _ in spec.values()) + 1
    parts = fields(F.col(line_col), sep)
    valid = F.size(parts) >= needed
    for index, type_name in spec.values():
        if type_name != "string":
            text = parts[index]
            number = text.try_cast("bigint" if type_name == "millis" else type_name)
            fits = number.between(-MAX_MILLIS, MAX_MILLIS) if type_name == "millis" else number.isNotNull()
            valid = valid & text.rlike(INTEGER_TEXT) & F.coalesce(fits, F.lit(False))
    checked = F.when(valid, parts).otherwise(
        F.raise_error(F.concat(F.lit("malformed line: "), F.col(line_col))).cast("array<string>"))
    staged = lines.select(*keep, checked.alias("__f"))
    out = []
    for name, (index, type_name) in spec.items():
        raw = F.col("__f")[index]
        typed = {"string": raw, "millis": raw.cast("bigint")}.get(type_name)
        out.append((raw.cast(type_name) if typed is None else typed).alias(name))
    return staged.select(*keep, *out)


def parse_traffic(lines: DataFrame, *, line_col: str = "line", keep: Iterable[str] = ()) -> DataFrame:
    """Access-log lines to ``phone, t1, t2, t3, t4``; the phone is kept exactly as text."""
    return parse_fields(lines, TRAFFIC_FIELDS, line_col=line_col,
                        min_fields=TRAFFIC_MIN_FIELDS, keep=keep)


def parse_int_pairs(lines: DataFrame, *, line_col: str = "line") -> DataFrame:
    """``k<TAB>v`` lines to 32-bit ``k, v``; extra fields are ignored."""
    return parse_fields(lines, PAIR_FIELDS, line_col=line_col, min_fields=2)


def explode_tokens(lines: DataFrame, *, line_col: str = "line", sep: str = "\t",
                   keep: Iterable[str] = (), position: str | None = None,
                   word_col: str = "word") -> DataFrame:
    """One row per separated field of each line, unchanged (no trimming or case folding).

    With ``position`` the 0-based index of the field in its line is added under that name.
    """
    parts = fields(F.col(line_col), sep)
    if position:
        return lines.select(*keep, F.posexplode(parts).alias(position, word_col))
    return lines.select(*keep, F.explode(parts).alias(word_col))


def drop_lines_containing(lines: DataFrame, terms: Iterable[str], *, line_col: str = "line") -> DataFrame:
    """Drop every line that holds any of ``terms`` as a case-sensitive substring."""
    cond = F.lit(False)
    for term in terms:
        cond = cond | F.col(line_col).contains(term)
    return lines.where(~cond)


def drop_header_rows(df: DataFrame, column: str = "child", marker: str = "child") -> DataFrame:
    """Drop every row whose ``column`` equals ``marker`` exactly (headers and matching data)."""
    return df.where(F.col(column) != F.lit(marker))


def drop_short_rows(lines: DataFrame, min_fields: int = 2, *, line_col: str = "line",
                    sep: str = "\t") -> DataFrame:
    """Keep lines with at least ``min_fields`` separated fields."""
    return lines.where(F.size(fields(F.col(line_col), sep)) >= min_fields)


def parse_edges(lines: DataFrame, dialect: str = "whitespace", *, line_col: str = "line",
                header: str | None = "child") -> DataFrame:
    """Child-parent lines to ``child, parent`` rows.

    ``whitespace``: exactly two whitespace tokens per line, otherwise the job fails.
    ``tab``: the first two tab-separated fields; lines with fewer are skipped and further
    fields ignored, so names keep their spaces. In both dialects rows whose child equals
    ``header`` are dropped (pass ``None`` to keep them).
    """
    if dialect == "whitespace":
        tokens = ws_tokens(F.col(line_col))
        checked = F.when(F.size(tokens) == 2, tokens).otherwise(
            F.raise_error(F.concat(F.lit("edge line without exactly two tokens: "),
                                   F.col(line_col))).cast("array<string>"))
        edges = lines.select(checked.alias("__t")).select(
            F.col("__t")[0].alias("child"), F.col("__t")[1].alias("parent"))
    elif dialect == "tab":
        parts = fields(F.col(line_col), "\t")
        edges = (lines.select(parts.alias("__t")).where(F.size("__t") >= 2)
                 .select(F.col("__t")[0].alias("child"), F.col("__t")[1].alias("parent")))
    else:
        raise ValueError(f"unknown edge dialect {dialect!r}")
    return drop_header_rows(edges, "child", header) if header is not None else edges


def classify_records(lines: DataFrame, *, line_col: str = "line",
                     header_terms: Iterable[str] | None = ("factoryname", "addressed")) -> DataFrame:
    """Split a mixed stream of factory and address lines into ``side, key, name`` rows.

    A token whose first character is an ASCII digit is an id. ``key`` is the last id token,
    as text (``01`` and ``1`` differ); earlier ids are dropped. ``name`` is every other token
    joined by single spaces. A line is a ``factory`` when some name token comes before its
    last id, otherwise an ``address``; a line without any id is ignored. Lines containing a
    header term are dropped first, data lines included.
    """
    if header_terms:
        lines = drop_lines_containing(lines, header_terms, line_col=line_col)
    tokens = ws_tokens(F.col(line_col))
    staged = lines.select(tokens.alias("__t")).select(
        "__t", F.transform("__t", lambda tok: tok.rlike("^[0-9]")).alias("__id"))
    staged = staged.select(
        "__t",
        F.array_position("__id", True).alias("__first_id"),
        (F.size("__id") - F.array_position(F.reverse("__id"), True) + 1).alias("__last_id"),
        F.array_position("__id", False).alias("__first_word"),
    ).where(F.col("__first_id") > 0)
    return staged.select(
        F.when((F.col("__first_word") > 0) & (F.col("__first_word") < F.col("__last_id")),
               F.lit("factory")).otherwise(F.lit("address")).alias("side"),
        F.element_at("__t", F.col("__last_id").cast("int")).alias("key"),
        F.array_join(F.filter("__t", lambda tok: ~tok.rlike("^[0-9]")), " ").alias("name"),
    )
