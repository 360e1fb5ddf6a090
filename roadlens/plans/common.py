"""Shared pieces of the runnable jobs: table access and SQL fragments for cross-checks.

The SQL fragments are DuckDB dialect. They restate, in plain SQL over the
same Parquet tables, what a job computes; the test-suite runs both and
compares the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.functions.codes import SEVERITY_CODES, TRAFFIC_LABELS, WEATHER_CODES
from roadlens.functions.delay import NUMBER_WORDS, TENS_WORDS, UNIT_WORDS
from roadlens.operators.reports import busiest_city
from roadlens.sources.tables import read_table


def events(spark: SparkSession, base: str) -> DataFrame:
    """The typed event table of a folder of tables."""
    return read_table(spark, base, "road_events")


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of tables, with its fixed schema."""
    return read_table(spark, base, name)


def default_city(spark: SparkSession, base: str, city: str | None) -> str | None:
    """``city`` if given, else the city with the most traffic rows (one value from Spark)."""
    if city is not None:
        return city
    row = busiest_city(events(spark, base)).first()
    return None if row is None else row["city"]


def _case(expr: str, mapping: dict, default) -> str:
    whens = " ".join(f"WHEN {expr} = '{k}' THEN {v}" for k, v in mapping.items())
    return f"(CASE {whens} ELSE {default} END)"


def sql_number_word(expr: str) -> str:
    """DuckDB: value of an exact number word, else 0."""
    return _case(expr, NUMBER_WORDS, 0)


def sql_number(expr: str) -> str:
    """DuckDB: value of an all-digit token below 2^31 or of a number word, else 0."""
    word = _case(expr, NUMBER_WORDS, 0)
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') AND TRY_CAST({expr} AS HUGEINT) < 2147483648 "
        f"THEN CAST(TRY_CAST({expr} AS HUGEINT) AS INTEGER) ELSE {word} END)"
    )


def sql_delay(col: str = "description") -> str:
    """DuckDB: the delay in minutes read from a description (literal reading)."""
    run = f"regexp_extract({col}, '([A-Za-z0-9_]*) minute', 1)"
    return f"COALESCE({sql_number(run)}, 0)"


def sql_delay_compound(col: str = "description") -> str:
    """DuckDB: the compound reading (tens word, hyphen or space, unit word)."""
    before = f"(CASE WHEN instr({col}, ' minute') > 0 THEN substr({col}, 1, instr({col}, ' minute') - 1) END)"
    pattern = f"(?:^|[^A-Za-z0-9_])({'|'.join(TENS_WORDS)})[- ]({'|'.join(UNIT_WORDS)})$"
    tens = f"regexp_extract({before}, '{pattern}', 1)"
    units = f"regexp_extract({before}, '{pattern}', 2)"
    both = f"({_case(tens, NUMBER_WORDS, 0)} + {_case(units, NUMBER_WORDS, 0)})"
    return f"(CASE WHEN COALESCE({tens}, '') <> '' THEN {both} ELSE {sql_delay(col)} END)"


def sql_traffic_label(col: str = "type") -> str:
    """DuckDB: traffic label code of a type (-1 when unknown)."""
    return _case(col, TRAFFIC_LABELS, -1)


def sql_weather_code(col: str = "type") -> str:
    """DuckDB: weather type code (6 when other)."""
    return _case(col, WEATHER_CODES, 6)


def sql_severity_code(col: str = "severity") -> str:
    """DuckDB: severity code (0 when other)."""
    return _case(col, SEVERITY_CODES, 0)


def sql_ts(text: str) -> str:
    """DuckDB: a UTC timestamp literal."""
    return f"TIMESTAMPTZ '{text}+00'"


SQL_DELAY = sql_delay()
SQL_BUSIEST_CITY = (
    "(SELECT city FROM road_events WHERE source = 'T' AND city IS NOT NULL "
    "GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)"
)


_SQL_FIELD = r""",("(?:[^"]|"")*(?:"[^,]*|$)|[^,]*)"""
_SQL_QUOTED = r"""^"((?:[^"]|"")*)"?(.*)$"""
_SQL_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def sql_split(table_name: str, text_col: str, keep: list[str], where: str = "TRUE") -> str:
    """DuckDB: rows of ``table_name`` with ``fld`` (unquoted fields, empty -> NULL) and ``n_fields``.

    The same CSV grammar as the Spark decoder: quoted fields hold commas and
    doubled quotes, an unclosed quote runs to the end; a blank line has no fields.
    """
    unquote = (
        f"nullif(CASE WHEN starts_with(p, '\"') THEN replace(regexp_extract(p, '{_SQL_QUOTED}', 1), '\"\"', '\"')"
        f" || regexp_extract(p, '{_SQL_QUOTED}', 2) ELSE p END, '')"
    )
    cols = ", ".join(keep)
    return (
        f"SELECT {cols}, {text_col} AS _text, list_transform(_parts, lambda p: {unquote}) AS fld, "
        f"CASE WHEN {text_col} = '' THEN 0 ELSE len(_parts) END AS n_fields FROM ("
        f"SELECT *, regexp_extract_all(',' || {text_col}, '{_SQL_FIELD}', 1) AS _parts "
        f"FROM {table_name} WHERE {where})"
    )


def sql_field(i: int, name: str) -> str:
    """DuckDB: typed field ``i`` (0-based) of ``fld`` under the event column ``name``."""
    f = f"fld[{i + 1}]"
    if name in ("start_time", "end_time"):
        return f"try_strptime({f}, '%Y-%m-%d %H:%M:%S') AS {name}"
    if name in ("lat", "lng", "distance_mi"):
        return f"CASE WHEN regexp_full_match({f}, '{_SQL_DECIMAL}') THEN TRY_CAST({f} AS DOUBLE) END AS {name}"
    return f"{f} AS {name}"
