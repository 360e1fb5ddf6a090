"""Space-time pairing of traffic events with weather events.

A traffic row and a weather row pair when all of these hold:

* their key columns are equal (city by default; NULL never matches);
* both have coordinates and lie at most ``radius_m`` apart (haversine);
* one stored interval contains the other, bounds inclusive:
  ``(t.start <= w.start and t.end >= w.end) or (w.start <= t.start and w.end >= t.end)``,
  using the stored times even when ``end < start``.

Every matching pair of rows is one output row: repeated rows give repeated
pairs and there is no nearest-match choice.

How it scales
-------------
Joining on the key alone would compare every traffic row of a city with every
weather row of that city, and one city may hold a third of the data. The time
condition is turned into extra equi-join keys instead:

* If two intervals match, their *hulls* ``[min(start, end), max(start, end)]``
  overlap, and the later of the two hull starts lies in both hulls.
* Time is cut into buckets on several levels; level ``k`` has width
  ``base * factor**k``. A row's *native* level is the first whose width is at
  least its hull length, so the hull touches at most two buckets there.
* A pair is looked up on the level ``L = max(native_t, native_w)``, in the
  one bucket of that level that holds the later hull start. The row with the
  lower native level also emits its (at most two) buckets, as a *visitor*, on
  every coarser level that is native to some row of the other side with its keys.
* One equi-join on ``(keys, level, bucket, role)`` meets traffic natives
  with weather natives and visitors, and traffic visitors with weather
  natives only; every pair is found exactly once, so no ``distinct`` and no
  cartesian product is needed, and visitors never meet visitors.

Most rows are expanded into one or two rows, those of cities with long
intervals into a handful, and every bucket is a separate join key, so the busiest
city is spread over many tasks. Some keys are crowded all the same: a single long interval
draws all rows of its city into one wide bucket as visitors, and a city may see
very many events within two hours. So the rows at every key are counted first,
and crowded keys are cut into parts: each side is dealt over its own parts by a
hash and copied to those of the other side, so every pair still meets once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.geo import haversine_m
from roadlens.operators.filters import by_source
from roadlens.session import run_folder
from roadlens.sources.sinks import write_table

DEFAULT_RADIUS_M = 5000.0
BASE_SECONDS = 2 * 3600
FACTOR = 16
LEVELS = 6  # 2 h, 32 h, 21 d, 341 d, 15 y, 243 y
# A join key with more rows of one side is cut into parts.
MAX_KEY_ROWS = 20_000


def level_widths(base_seconds: int = BASE_SECONDS, factor: int = FACTOR, levels: int = LEVELS) -> list[int]:
    """Bucket width of every level, in microseconds."""
    return [base_seconds * 1_000_000 * factor**k for k in range(levels)]


def _bucket_sql(micros: str, width: str) -> Column:
    """Bucket number ``floor(micros / width)`` by exact integer division (also before 1970).

    ``micros`` and ``width`` are SQL expressions of long values.
    """
    return F.expr(
        f"CASE WHEN {micros} >= 0 THEN {micros} div {width} ELSE -((-{micros} - 1L) div {width}) - 1L END"
    )


def within_radius(lat1, lng1, lat2, lng2, radius_m: float = DEFAULT_RADIUS_M) -> Column:
    """Both positions known and at most ``radius_m`` apart."""
    known = lat1.isNotNull() & lng1.isNotNull() & lat2.isNotNull() & lng2.isNotNull()
    return known & (haversine_m(lat1, lng1, lat2, lng2) <= F.lit(radius_m))


def either_contains(t_start, t_end, w_start, w_end) -> Column:
    """One interval contains the other, bounds inclusive (partial overlap fails)."""
    return ((t_start <= w_start) & (t_end >= w_end)) | ((w_start <= t_start) & (w_end >= t_end))


def overlap(t_start, t_end, w_start, w_end) -> Column:
    """The intervals share at least one moment, bounds inclusive."""
    return (t_start <= w_end) & (w_start <= t_end)


def native_level(widths: list[int], start: str = "start_time", end: str = "end_time") -> Column:
    """First level whose bucket width is at least the row's hull length (the last level at most)."""
    s, e = F.unix_micros(F.col(start)), F.unix_micros(F.col(end))
    length = F.greatest(s, e) - F.least(s, e)
    native = F.lit(len(widths) - 1)
    for k in reversed(range(len(widths) - 1)):
        native = F.when(length <= F.lit(widths[k]), F.lit(k)).otherwise(native)
    return native.cast("int")


def _prepare(df: DataFrame, prefix: str, keys: list[str], widths: list[int]) -> DataFrame:
    """Key columns, hull bounds, native level and the side's payload, prefixed."""
    s = F.unix_micros(F.col("start_time"))
    e = F.unix_micros(F.col("end_time"))
    return df.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(f"{prefix}{c}") for c in df.columns],
        F.least(s, e).alias(f"{prefix}_lo"),
        F.greatest(s, e).alias(f"{prefix}_hi"),
        native_level(widths).alias(f"{prefix}_native"),
    )


def _emit(df: DataFrame, prefix: str, widths: list[int], met: Column, natives_twice: bool) -> DataFrame:
    """Explode rows into ``(_level, _bucket, _role)`` join keys.

    A row emits its buckets on its native level with role 0 and, as a
    visitor, its buckets on every coarser level whose bit is set in ``met``
    with role 1. With ``natives_twice`` (the weather side) the roles mean what the row
    meets instead: native buckets are emitted with role 0 (to meet traffic
    natives) and, above level 0, again with role 1 (to meet traffic
    visitors), while visitor buckets get role 0.

    Below the last level a hull touches at most two buckets, so the keys are
    a fixed array of conditional entries (code-generated, no lambdas); only
    rows longer than the last level's width enumerate their buckets.
    """
    native = F.col(f"{prefix}_native")
    lo, hi = F.col(f"{prefix}_lo"), F.col(f"{prefix}_hi")
    last = len(widths) - 1
    # Both bucket numbers of every level, computed once in a projection.
    df = df.withColumns({
        f"_b{k}{end}": _bucket_sql(f"{prefix}_{end}", f"{width}L")
        for k, width in enumerate(widths) for end in ("lo", "hi")
    })
    entries = []
    for k in range(len(widths)):
        is_native = native == F.lit(k)
        on_level = is_native | ((native < F.lit(k)) & (met.bitwiseAND(F.lit(1 << k)) != 0))
        if natives_twice:
            role_sets = [(F.lit(0), F.lit(True)), (F.lit(1), is_native & (native > 0))]
        else:
            role_sets = [(F.when(is_native, F.lit(0)).otherwise(F.lit(1)), F.lit(True))]
        first, second = F.col(f"_b{k}lo"), F.col(f"_b{k}hi")
        for bucket, present in ((first, F.lit(True)), (second, second != first)):
            if k == last:
                present = present & ((second - first) <= F.lit(1))
            for role, wanted in role_sets:
                entries.append(F.when(on_level & present & wanted, F.struct(
                    F.lit(k).alias("_level"), bucket.alias("_bucket"), role.alias("_role"))))
    keys = F.array_compact(F.array(*entries))
    # Hulls longer than the last level's width: enumerate their buckets there.
    long_first, long_last = F.col(f"_b{last}lo"), F.col(f"_b{last}hi")
    last_roles = [F.lit(0), F.lit(1)] if natives_twice else [F.lit(0)]
    long_keys = F.when(
        (native == F.lit(last)) & ((long_last - long_first) > F.lit(1)),
        F.flatten(F.transform(
            F.sequence(long_first, long_last),
            lambda b: F.array(*[F.struct(F.lit(last).alias("_level"), b.alias("_bucket"), r.alias("_role"))
                                for r in last_roles]),
        )),
    )
    all_keys = F.when(long_keys.isNull(), keys).otherwise(F.concat(keys, long_keys))
    keyed = df.withColumn("_lb", F.explode(all_keys))
    scratch = [f"_b{k}{end}" for k in range(len(widths)) for end in ("lo", "hi")]
    keyed = keyed.select("*", "_lb._level", "_lb._bucket", "_lb._role").drop("_lb", *scratch)
    return keyed


def _deal(keyed: DataFrame, prefix: str, splits: DataFrame, keys: list[str]) -> DataFrame:
    """Deal the rows of crowded keys over the parts of their own side, copied to each part of the other side."""
    own, other = ("_tp", "_wp") if prefix == "t_" else ("_wp", "_tp")
    parts = lambda c: F.coalesce(c, F.lit(1))
    dealt = F.pmod(F.hash(f"{prefix}_lo", f"{prefix}_hi", f"{prefix}lat", f"{prefix}lng"), parts(F.col(own)))
    pieces = F.transform(F.sequence(F.lit(0), parts(F.col(other)) - 1), lambda i: F.struct(dealt.alias(own), i.alias(other)))
    return keyed.join(splits, keys, "left").withColumn("_piece", F.explode(pieces)).drop("_tp", "_wp").select("*", "_piece.*").drop("_piece")


@dataclass
class Load:
    """What the rows of both sides say about the join keys: the levels in use, and how to cut crowded keys."""

    levels: DataFrame  # _k0, ..., _t_levels, _w_levels
    splits: DataFrame  # _k0, ..., _level, _bucket, _role, _tp, _wp


def measure_load(rows: DataFrame, keys: list[str], is_traffic: Column, widths: list[int],
                 max_key_rows: int | None = None) -> Load:
    """Count both sides' rows in one scan, by key, native level and bucket.

    The counts tell which levels above the first are native to a row of either
    side of a key, as bits, and how many rows meet at every join key: natives
    of its level, and visitors from finer ones. A key where one side has over
    ``max_key_rows`` rows gets that many more parts for it. Only keys with long
    intervals or crowded buckets have rows in the results. Both tables are
    written, so Spark knows their size when it joins them and broadcasts them
    only if they are small.
    """
    spark = rows.sparkSession
    most = max_key_rows or MAX_KEY_ROWS
    by_key = [f"_k{i}" for i in range(len(keys))]
    placed = rows.select(*[F.col(k).alias(n) for k, n in zip(keys, by_key)], is_traffic.alias("_traffic"),
                         native_level(widths).alias("_native"), F.unix_micros("start_time").alias("_s"), F.unix_micros("end_time").alias("_e"))
    width = f"element_at(array({', '.join(f'{x}L' for x in widths)}), _native + 1)"
    # Intervals that touch two buckets count in both.
    touched = F.array_distinct(F.array(_bucket_sql("_s", width), _bucket_sql("_e", width)))
    counts = placed.withColumn("_bucket", F.explode(touched)).groupBy(*by_key, "_native", "_bucket").agg(
        F.count_if(F.col("_traffic")).alias("_t"), F.count_if(~F.col("_traffic")).alias("_w")
    )
    folder = run_folder(spark, "join_load")
    write_table(counts, f"{folder}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{folder}/counts")

    bit = F.expr("shiftleft(1, _native)")
    levels = counts.filter("_native > 0").groupBy(*by_key).agg(*[
        F.coalesce(F.bit_or(F.when(F.col(n) > 0, bit)), F.lit(0)).alias(name) for n, name in (("_t", "_t_levels"), ("_w", "_w_levels"))
    ])
    # A bucket of a coarser level also sees the rows of the finer buckets inside it, as visitors.
    ratio = widths[1] // widths[0]
    finer = counts.withColumn("_up", F.explode(F.sequence(F.col("_native"), F.lit(len(widths) - 1)))).withColumn(
        "_bucket", F.floor(F.col("_bucket") / F.pow(F.lit(float(ratio)), F.col("_up") - F.col("_native"))).cast("long"))
    native = F.col("_native") == F.col("_up")
    total = lambda side, which: F.coalesce(F.sum(F.when(which, F.col(side))), F.lit(0))
    met = finer.groupBy(*by_key, F.col("_up").alias("_level"), "_bucket").agg(
        total("_t", native).alias("_tn"), total("_t", ~native).alias("_tv"), total("_w", native).alias("_wn"), F.sum("_w").alias("_wa")
    )
    # Role 0 joins traffic natives with all weather, role 1 traffic visitors with weather natives.
    roles = F.array(F.struct(F.lit(0).alias("_role"), F.col("_tn").alias("_t"), F.col("_wa").alias("_w")),
                    F.struct(F.lit(1).alias("_role"), F.col("_tv").alias("_t"), F.col("_wn").alias("_w")))
    parts = lambda side: F.ceil(F.greatest(F.col(side), F.lit(1)) / most).cast("int")
    splits = met.select(*by_key, "_level", "_bucket", F.inline(roles)).filter(
        f"_t > 0 AND _w > 0 AND greatest(_t, _w) > {most}"
    ).select(*by_key, "_level", "_bucket", "_role", parts("_t").alias("_tp"), parts("_w").alias("_wp"))
    tables = []
    for name, found in (("levels", levels), ("splits", splits)):
        write_table(found, f"{folder}/{name}")
        tables.append(spark.read.schema(found.schema).parquet(f"{folder}/{name}"))
    return Load(*tables)


def space_time_join(
    traffic: DataFrame,
    weather: DataFrame,
    keys: tuple[str, ...] | list[str] = ("city",),
    radius_m: float = DEFAULT_RADIUS_M,
    base_seconds: int = BASE_SECONDS,
    factor: int = FACTOR,
    levels: int = LEVELS,
    load: Load | None = None,
    in_time: Callable[..., Column] = either_contains,
) -> DataFrame:
    """All (traffic, weather) row pairs matching on keys, radius and containment.

    The output has every traffic column prefixed ``t_``, every weather column
    prefixed ``w_`` and ``distance_m``. One shuffle per side and one
    equi-join on ``(keys, level, bucket, role, parts)``: role 0 joins traffic natives
    with weather natives and visitors, role 1 traffic visitors with weather
    natives. ``load`` passes what ``measure_load`` found where both sides can
    be measured in one scan. ``in_time`` replaces containment by another
    condition on the four times that only overlapping intervals can meet.
    """
    keys = list(keys)
    widths = level_widths(base_seconds, factor, levels)
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    located = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    traffic, weather = traffic.filter(key_ok & located), weather.filter(key_ok & located)
    if load is None:
        used = [*keys, "start_time", "end_time"]
        sides = [df.select(*used, F.lit(side).alias("_side")) for df, side in ((traffic, True), (weather, False))]
        load = measure_load(sides[0].union(sides[1]), keys, F.col("_side"), widths)
    by_key = [f"_k{i}" for i in range(len(keys))]
    t = _prepare(traffic, "t_", keys, widths).join(load.levels.select(*by_key, "_w_levels"), by_key, "left")
    w = _prepare(weather, "w_", keys, widths).join(load.levels.select(*by_key, "_t_levels"), by_key, "left")
    met_at = [*by_key, "_level", "_bucket", "_role"]

    t_keyed = _emit(t, "t_", widths, F.coalesce("_w_levels", F.lit(0)), natives_twice=False).drop("_w_levels")
    w_keyed = _emit(w, "w_", widths, F.coalesce("_t_levels", F.lit(0)), natives_twice=True).drop("_t_levels")

    # The pair belongs to the bucket, on the join level, of the later hull start.
    level_width = f"element_at(array({', '.join(f'{x}L' for x in widths)}), _level + 1)"
    meet_bucket = _bucket_sql("greatest(t__lo, w__lo)", level_width)
    cond = (
        (F.col("_bucket") == meet_bucket)
        & in_time(F.col("t_start_time"), F.col("t_end_time"), F.col("w_start_time"), F.col("w_end_time"))
        & within_radius(F.col("t_lat"), F.col("t_lng"), F.col("w_lat"), F.col("w_lng"), radius_m)
    )
    t_dealt, w_dealt = (_deal(rows, side, load.splits, met_at) for rows, side in ((t_keyed, "t_"), (w_keyed, "w_")))
    pairs = t_dealt.join(w_dealt, [*met_at, "_tp", "_wp"]).filter(cond)
    out_cols = [c for c in pairs.columns if c.startswith(("t_", "w_")) and not c.startswith(("t__", "w__"))]
    dist = haversine_m(F.col("t_lat"), F.col("t_lng"), F.col("w_lat"), F.col("w_lng")).alias("distance_m")
    return pairs.select(*out_cols, dist)


def event_pairs(
    events: DataFrame,
    keys: tuple[str, ...] | list[str] = ("city",),
    radius_m: float = DEFAULT_RADIUS_M,
    columns: tuple[str, ...] = ("event_id", "type", "severity", "city", "state"),
) -> DataFrame:
    """Pairs of traffic and weather rows of one event table (see ``space_time_join``)."""
    needed = list(dict.fromkeys([*columns, *keys, "start_time", "end_time", "lat", "lng"]))
    traffic = by_source(events, "T").select(*needed)
    weather = by_source(events, "W").select(*needed)
    # Both sides are measured in one scan.
    usable = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    for k in keys:
        usable = usable & F.col(k).isNotNull()
    both = events.filter(F.col("source").isin("T", "W") & usable)
    load = measure_load(both, list(keys), F.col("source") == "T", level_widths())
    return space_time_join(traffic, weather, keys, radius_m, load=load)


def weather_traffic_pairs(events: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Traffic-weather pairs on city, in the published column layout."""
    p = event_pairs(events, ("city",), radius_m)
    return p.select(
        F.col("t_event_id").alias("traffic_id"),
        F.col("w_event_id").alias("weather_id"),
        F.col("t_city").alias("city"),
        F.col("t_type").alias("traffic_type"),
        F.col("w_type").alias("weather_type"),
        F.col("w_severity").alias("weather_severity"),
        F.col("w_lat").alias("weather_lat"),
        F.col("w_lng").alias("weather_lng"),
        "distance_m",
    )


def weather_traffic_pairs_city_state(events: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Traffic-weather pairs keyed on city and state, so namesakes never pair."""
    p = event_pairs(events, ("city", "state"), radius_m)
    return p.select(
        F.col("t_event_id").alias("traffic_id"),
        F.col("w_event_id").alias("weather_id"),
        F.col("t_city").alias("city"),
        F.col("t_state").alias("state"),
        "distance_m",
    )
