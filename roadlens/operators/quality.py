"""Data quality checks and de-duplication of the event table and documents.

Few ids occur on more than one row. They are found by counting the ids alone,
which combines before the shuffle, and only their rows are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.schema import EVENT_COLUMNS

KNOWN_TYPES = [
    "Congestion", "Accident", "Broken-Vehicle", "Construction", "Event",
    "Lane-Blocked", "Flow-Incident", "Rain", "Snow", "Fog", "Precipitation",
    "Severe-Cold", "Storm", "Hail", "Other",
]

RULES = [
    "source_unknown", "type_unknown", "coords_missing", "coords_zero",
    "interval_inverted", "interval_empty", "city_missing", "city_untrimmed",
    "id_repeated", "row_repeated",
]


def _id_counts(df: DataFrame) -> DataFrame:
    """Rows per event id, for ids on several rows."""
    return df.groupBy("event_id").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")


def _with_repeated_id(df: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose event id occurs on several rows (``left_anti``: the others)."""
    ids = _id_counts(df).select(F.col("event_id").alias("_id"))
    return df.join(ids, df["event_id"].eqNullSafe(ids["_id"]), how)


def validation_report(events: DataFrame) -> DataFrame:
    """Number of rows breaking each rule; all ten rules always present."""
    src, typ, city = F.col("source"), F.col("type"), F.col("city")
    lat, lng = F.col("lat"), F.col("lng")
    s, e = F.col("start_time"), F.col("end_time")
    flags = events.agg(
        F.count_if(src.isNull() | ~src.isin("T", "W")).alias("source_unknown"),
        F.count_if(typ.isNull() | ~typ.isin(KNOWN_TYPES)).alias("type_unknown"),
        F.count_if(lat.isNull() | lng.isNull()).alias("coords_missing"),
        F.count_if((lat == 0) & (lng == 0)).alias("coords_zero"),
        F.count_if(e < s).alias("interval_inverted"),
        F.count_if(e == s).alias("interval_empty"),
        F.count_if(city.isNull()).alias("city_missing"),
        F.count_if(city != F.regexp_replace(city, r"^\s+|\s+$", "")).alias("city_untrimmed"),
    )
    ids = _id_counts(events).agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("id_repeated"))
    # Equal rows have equal ids, so they are all among the rows with repeated ids.
    versions = _with_repeated_id(events).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    extra = versions.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("row_repeated"))
    per_row = flags.select(_stack(RULES[:8]).alias("r")).select("r.rule", "r.n_rows")
    for totals, rule in ((ids, "id_repeated"), (extra, "row_repeated")):
        per_row = per_row.union(totals.select(F.lit(rule), F.col(rule).cast("long")))
    return per_row


def _stack(rules: list[str]):
    return F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("n_rows")) for r in rules
    ]))


def duplicate_ids(events: DataFrame) -> DataFrame:
    """Event ids on two or more rows, with the number of rows and of distinct versions."""
    versions = _with_repeated_id(events).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy("event_id").agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))


def deduplicate(events: DataFrame) -> DataFrame:
    """One row per event id: the version with the latest end time, unchanged."""
    latest = F.max_by(F.struct(*EVENT_COLUMNS), F.col("end_time"))
    repeated = _with_repeated_id(events).groupBy("event_id").agg(latest.alias("_row")).select("_row.*")
    return _with_repeated_id(events, "left_anti").select(*EVENT_COLUMNS).unionByName(repeated)


def document_duplicates(docs: DataFrame) -> DataFrame:
    """Events stored as two or more documents, and whether those documents agree."""
    content = [c for c in docs.columns if c != "doc_id"]
    per_doc = _with_repeated_id(docs).groupBy(*content).agg(
        F.count(F.lit(1)).alias("_docs"),
        F.min("doc_id").alias("_first"),
        F.max("doc_id").alias("_last"),
    )
    return (
        per_doc.groupBy("event_id")
        .agg(
            F.sum("_docs").alias("n_docs"),
            F.min("_first").alias("first_doc_id"),
            F.max("_last").alias("last_doc_id"),
            (F.count(F.lit(1)) == 1).alias("same_content"),
        )
    )


def latest_documents(docs: DataFrame) -> DataFrame:
    """Each event's standing document: the one with the greatest ``doc_id`` (ids before no id)."""
    cols = docs.columns
    order = F.struct(F.col("doc_id").isNotNull(), F.col("doc_id"))
    return docs.groupBy("event_id").agg(F.max_by(F.struct(*cols), order).alias("_d")).select("_d.*")
