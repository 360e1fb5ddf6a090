"""Raw event lines: decode, set aside, encode and route to topics.

One CSV grammar serves the file ingest, the topic replay and the stream
decoders (see ``roadlens.functions.csvline``). The splitting runs once per
line as a JVM expression; every later test reads the split array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.csvline import N_FIELDS, encode_line, event_columns, split_fields, unquote
from roadlens.schema import EVENT_COLUMNS, TOPIC_TRAFFIC, TOPIC_WEATHER

SOURCES = ("T", "W")
TOPIC_OF_SOURCE = {"T": TOPIC_TRAFFIC, "W": TOPIC_WEATHER}


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields`` (raw split) and ``_n`` (field count, 0 for an empty line)."""
    line = F.col(line_col)
    # A generator keeps the split in one place; a plain column would be copied into every filter above it.
    split = lines.select("*", F.explode(F.array(split_fields(line))).alias("_fields"))
    return split.withColumn(
        "_n", F.when(line == F.lit(""), F.lit(0)).otherwise(F.size("_fields"))
    )


def source_field():
    """Text of the Source field of a split line."""
    return unquote(F.get(F.col("_fields"), 1))


def decodes():
    """The line has exactly 20 fields (an empty line has none)."""
    return F.col("_n") == F.lit(N_FIELDS)


def is_event():
    """The line decodes and its Source field is exactly ``T`` or ``W``."""
    return decodes() & source_field().isin(*SOURCES)


def reject_reason():
    """Why a line is not an event: blank, short, long or source; NULL for events."""
    n = F.col("_n")
    return (
        F.when(n == 0, F.lit("blank"))
        .when(n < N_FIELDS, F.lit("short"))
        .when(n > N_FIELDS, F.lit("long"))
        .when(~F.coalesce(source_field().isin(*SOURCES), F.lit(False)), F.lit("source"))
    )


def decode_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None,
                 names: list[str] | None = None) -> DataFrame:
    """Typed event columns of every line that splits into exactly 20 fields.

    ``keep`` columns of the input (for example ``line_no`` or topic
    coordinates) are passed through in front.
    """
    keep = list(keep or [])
    split = with_fields(lines, line_col).filter(decodes())
    return split.select(*keep, *event_columns(F.col("_fields"), names))


def split_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(events, rejected)``: typed events, and the other lines with a reason.

    Every line lands on exactly one side.
    """
    keep = list(keep or [])
    split = with_fields(lines, line_col)
    events = split.filter(is_event()).select(*keep, *event_columns(F.col("_fields")))
    rejected = (
        split.withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
        .select(*keep, F.col(line_col), "reason")
    )
    return events, rejected


def sorted_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Events and rejected lines side by side, so that one pass can write both.

    ``outcome`` is ``event`` for rows with typed event columns and ``rejected``
    for rows with the line and its ``reason``; the other columns are NULL.
    """
    split = with_fields(lines, line_col).withColumn("reason", reject_reason())
    valid = F.col("reason").isNull()
    return split.withColumn("_fields", F.when(valid, F.col("_fields"))).select(
        *(keep or []), *event_columns(F.col("_fields")), F.when(~valid, F.col(line_col)).alias("line"), "reason",
        F.when(valid, F.lit("event")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def encode_events(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each event row as a 20-field CSV line (``line``), with ``keep`` columns in front."""
    return events.select(*(keep or []), encode_line(EVENT_COLUMNS).alias("line"))


def route_lines(lines: DataFrame, mode: str = "T", line_col: str = "line",
                keep: list[str] | None = None) -> DataFrame:
    """Publishable lines with their topic: traffic to ``traffic-data``, weather to ``weather-data``.

    ``mode`` ``"T"`` keeps traffic, ``"W"`` weather, ``"A"`` both; any other
    value means ``"T"``. Header, blank, short, long and other-source lines are
    dropped; the kept value is the line unchanged.
    """
    wanted = {"T": ["T"], "W": ["W"], "A": ["T", "W"]}.get(mode, ["T"])
    split = with_fields(lines, line_col)
    src = source_field()
    topic = F.when(src == "T", F.lit(TOPIC_TRAFFIC)).when(src == "W", F.lit(TOPIC_WEATHER))
    return split.filter(decodes() & src.isin(*wanted)).select(
        *(keep or []), topic.alias("topic"), F.col(line_col).alias("value")
    )
