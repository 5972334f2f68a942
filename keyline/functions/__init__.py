"""Column expressions shared by the operators: field splitting, tokens and strict numbers."""

from keyline.functions.text import (
    fields,
    has_hidden_segment,
    lines_of,
    relative_path,
    strict_int,
    strict_long,
    tab_fields,
    ws_tokens,
)

__all__ = [
    "fields",
    "has_hidden_segment",
    "lines_of",
    "relative_path",
    "strict_int",
    "strict_long",
    "tab_fields",
    "ws_tokens",
]
