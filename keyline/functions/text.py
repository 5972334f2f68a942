"""Column expressions for parsing text lines.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation
and run on the executors without any Python round trip.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, LF, CR and form feed (not VT).
WS_TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Text that may be cast to a number: an optional sign, then ASCII digits only.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(line: Column | str, sep: str = "\t") -> Column:
    """Split on every ``sep`` and drop trailing empty fields.

    An empty line gives one empty field, a line made only of separators gives none, and
    empty fields before the last non-empty one are kept (``a<sep><sep>b`` is three fields).
    A NULL line gives NULL, which ``explode`` turns into no rows.
    """
    if len(sep) != 1:
        raise ValueError("the separator must be a single character")
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(sep))
    return (F.when((trimmed == F.lit("")) & (line != F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, re.escape(sep), -1)))


def tab_fields(line: Column | str) -> Column:
    """Tab-separated fields of a line, without trailing empty ones."""
    return fields(line, "\t")


def ws_tokens(line: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    return F.regexp_extract_all(_col(line), F.lit(WS_TOKEN_PATTERN), 0)


def _strict_number(text: Column, type_name: str, what: str) -> Column:
    # try_cast gives NULL for a value out of range, so the check holds without ANSI mode.
    ok = text.rlike(INTEGER_TEXT) & text.try_cast(type_name).isNotNull()
    error = F.raise_error(F.concat(F.lit(f"malformed {what}: "),
                                   F.coalesce(text, F.lit("<missing field>"))))
    return F.when(ok, text.try_cast(type_name)).otherwise(error.cast(type_name))


def strict_int(text: Column | str, what: str = "32-bit integer") -> Column:
    """Parse ``[+-]digits`` as a 32-bit int; anything else (blanks, missing field) fails the job."""
    return _strict_number(_col(text), "int", what)


def strict_long(text: Column | str, what: str = "64-bit integer") -> Column:
    """Parse ``[+-]digits`` as a 64-bit long; anything else fails the job."""
    return _strict_number(_col(text), "bigint", what)


def lines_of(text: Column | str) -> Column:
    """Split a text value into lines at every LF, keeping empty pieces (CR stays in its line)."""
    return F.split(_col(text), "\n", -1)


def relative_path(path: Column | str, root: str, *, encoded: bool = True) -> Column:
    """The part of a file location below the folder ``root`` (a plain, decoded path).

    ``_metadata.file_path`` is a URI with reserved characters percent-encoded (a space as
    ``%20``) while ``+`` stays literal, so ``+`` is protected before decoding; the
    ``binaryFile`` source's ``path`` column is a plain path (pass ``encoded=False``). When
    ``root`` is the file itself, its name is returned.
    """
    decoded = F.url_decode(F.replace(_col(path), F.lit("+"), F.lit("%2B"))) if encoded else _col(path)
    prefix = root.rstrip("/") + "/"
    at = F.locate(prefix, decoded)
    return F.when(at > 0, decoded.substr(at + len(prefix), F.lit(1 << 30))) \
        .otherwise(F.substring_index(decoded, "/", -1))


def has_hidden_segment(rel_path: Column | str) -> Column:
    """True when any ``/``-separated segment of a relative path starts with ``_`` or ``.``."""
    return _col(rel_path).rlike(r"(^|/)[_.]")
