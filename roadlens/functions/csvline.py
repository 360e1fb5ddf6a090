"""One CSV grammar for event lines, as Spark column expressions.

A line is split on commas; a field that starts with a double quote runs to
its closing quote, may hold commas and doubled quotes, and an unclosed quote
runs to the end of the line. Empty fields are NULL, all other text is kept
exactly (no trimming). Times are ``yyyy-MM-dd HH:mm:ss`` UTC and the three
numeric fields are decimal numbers; values that do not parse become NULL.

Splitting, unquoting and typing are regular-expression and cast expressions
evaluated in the JVM, so decoding a file or a topic never leaves whole-stage
code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.schema import EVENT_COLUMNS, NUMBER_COLUMNS, TIME_COLUMNS

N_FIELDS = len(EVENT_COLUMNS)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# One field after a separating comma: a quoted field (doubled quotes inside,
# possibly unclosed, possibly followed by stray text) or plain text.
# Possessive quantifiers keep the JVM regex engine from recursing once per
# character, so fields thousands of characters long are safe.
_FIELD = r'(?s),("(?:[^"]++|"")*+(?:"[^,]*+|$)|[^,]*+)'
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?(.*+)$'
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line) -> Column:
    """Raw fields of a CSV line (quotes still in place); NULL for a NULL line."""
    return F.regexp_extract_all(F.concat(F.lit(","), _as_col(line)), F.lit(_FIELD), 1)


def unquote(field) -> Column:
    """Text of one raw field: quotes removed, ``""`` -> ``"``, empty -> NULL."""
    f = _as_col(field)
    inner = F.concat(
        F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(f, _QUOTED, 2),
    )
    text = F.when(f.startswith('"'), inner).otherwise(f)
    return F.nullif(text, F.lit(""))


def parse_time(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (UTC session) to a timestamp, NULL if invalid."""
    return F.try_to_timestamp(_as_col(text), F.lit(TIME_FORMAT))


def parse_decimal(text) -> Column:
    """Decimal text to a double, NULL if it is not a plain decimal number."""
    t = _as_col(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def format_time(ts) -> Column:
    """Timestamp to ``yyyy-MM-dd HH:mm:ss`` text in the (UTC) session time zone."""
    return F.date_format(_as_col(ts), TIME_FORMAT)


def typed_field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, unquoted and typed, named as the event column."""
    name = EVENT_COLUMNS[i]
    text = unquote(F.get(fields, i))
    if name in TIME_COLUMNS:
        return parse_time(text).alias(name)
    if name in NUMBER_COLUMNS:
        return parse_decimal(text).alias(name)
    return text.alias(name)


def event_columns(fields: Column, names=None) -> list[Column]:
    """Typed event columns of a split line, all 20 or only ``names``."""
    wanted = EVENT_COLUMNS if names is None else list(names)
    return [typed_field(fields, EVENT_COLUMNS.index(n)) for n in wanted]


def encode_text(value) -> Column:
    """One CSV field for a text value: quoted when it holds a comma, quote or line break."""
    v = _as_col(value)
    needs_quotes = v.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(v), F.lit(""))


def encode_line(df_columns=None) -> Column:
    """20-field CSV line of a typed event row; NULL becomes an empty field."""
    parts = []
    for name in EVENT_COLUMNS if df_columns is None else df_columns:
        c = F.col(name)
        if name in TIME_COLUMNS:
            parts.append(F.coalesce(format_time(c), F.lit("")))
        elif name in NUMBER_COLUMNS:
            parts.append(F.coalesce(c.cast("string"), F.lit("")))
        else:
            parts.append(encode_text(c))
    return F.concat_ws(",", *parts)
