"""Station-hour deduplication and upsert of landed lines into the store.

The latest arrival per (usaf, wban, year, month, day, hour) wins. Both
operators take it with aggregates that keep one row per station-hour; neither
sorts rows within a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.schemas import HOUR_KEY, ISD_HOURLY, MEASURES

STORE_COLUMNS = [f.name for f in ISD_HOURLY.fields]

#: Rows are dealt to this many partitions at least, in sessions with fewer shuffle
#: partitions too. It is also the most that a reading task writes without a sort
#: (``spark.shuffle.sort.bypassMergeThreshold``).
LEAST_PARTITIONS = 200


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys``, so that steps by these keys need no other shuffle.

    The rebalance joins small partitions up to Spark's advisory partition size, so
    a task's share depends on that size and not on how few shuffle partitions the
    session has.
    """
    partitions = max(LEAST_PARTITIONS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.hint("rebalance", partitions, *keys)


def latest_per_station_hour(observations: DataFrame) -> DataFrame:
    """One row per station-hour: the one with the greatest ingested_at.

    Dates are keys as written; values are unchanged (-9999 stays -9999).
    Each measure is taken with ``max_by(measure, ingested_at)``: fixed-width
    buffers, so the hash aggregate applies. Every ``max_by`` sees the rows in
    the same order and keeps the first of equal arrival times, so when rows
    tie on ingested_at all measures come from one of the tied rows (which
    one is not fixed).

    Few station-hours come twice, so rows are shuffled first: a task then holds
    the keys of its own share, not all keys of the files it reads.
    """
    latest = [F.max_by(c, "ingested_at").alias(c) for c in MEASURES]
    return dealt(observations, *HOUR_KEY).groupBy(*HOUR_KEY).agg(*latest, F.max("ingested_at").alias("ingested_at"))


def landed_as_store_rows(scanned: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Scanned landed lines in the store's layout.

    ``scanned`` comes from ``weather_line_scan(lines, keep_landed_at=True,
    keep_missing_code=True)``, so a measure written as -9999 keeps the code
    and an unreadable one is null, as in the store. usaf and wban are the
    station's parts before and after its first hyphen (wban empty without
    one), and ingested_at is the landing time.
    The columns ``keep`` stay.
    """
    station = F.col("station")
    hyphen = F.instr(station, "-")
    return scanned.select(
        F.substring_index(station, "-", 1).alias("usaf"),
        F.when(hyphen > 0, station.substr(hyphen + 1, F.length(station))).otherwise(F.lit("")).alias("wban"),
        "year",
        "month",
        "day",
        "hour",
        *MEASURES,
        F.col("landed_at").alias("ingested_at"),
        *keep,
    )


def _latest_landed(landed: DataFrame) -> DataFrame:
    """One landed row per station-hour: latest landing, then greatest (file_name, line_no)."""
    order = ["ingested_at", "file_name", "line_no", *MEASURES]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("best")
    return (
        landed.groupBy(*HOUR_KEY)
        .agg(best)
        .select(*HOUR_KEY, *[F.col(f"best.{c}").alias(c) for c in MEASURES], "best.ingested_at")
    )


def upsert_observations(store: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge landed rows into the store so each station-hour holds its latest arrival.

    ``landed`` is :func:`landed_as_store_rows` output. The greatest
    ingested_at wins; on a tie a landed line beats a stored row, and among
    landed lines the greatest (file_name, line_no) wins. Stored rows that
    tie on ingested_at with different values may yield either.

    The landing is reduced first with those tie rules (a struct maximum over
    the incoming rows only). The store and the reduced landing then merge
    with ``max_by(measure, order)``, where the order is the arrival time in
    microseconds times two plus one for a landed row: fixed-width buffers,
    so the store side runs as a hash aggregate combined map-side, and every
    measure comes from the same winning row. Rerunning with the same
    landings gives the same table, since the result has one row per key.
    """
    arrival = F.unix_micros(F.col("ingested_at")) * 2
    stored = store.select(*STORE_COLUMNS, arrival.alias("arrival_order"))
    fresh = _latest_landed(landed).select(*STORE_COLUMNS, (arrival + 1).alias("arrival_order"))
    latest = [F.max_by(c, "arrival_order").alias(c) for c in [*MEASURES, "ingested_at"]]
    return (
        stored.unionByName(fresh)
        .groupBy(*HOUR_KEY)
        .agg(*latest)
        .select(*HOUR_KEY, *MEASURES, "ingested_at")
    )


def compare_landed(store: DataFrame, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per landed file, how many lines are rejected, new, changed or known to the store.

    ``accepted`` is :func:`landed_as_store_rows` output. A line is known if
    the store has its station-hour with the same eight measures, changed if
    it has the station-hour only with others. Each side of the joins has one
    row per key, so resends in the store multiply nothing. Columns: file_name,
    lines, rejected, added, known, changed.

    The store is first cut to the station-hours that landed. Its rows stream
    past a hash table of those hours, so a task holds a share of the landing
    and not of the store.
    """
    def stored(columns: list[str], found: str) -> DataFrame:
        return nearby.select(*[f"stored_{c}" for c in columns]).distinct().withColumn(found, F.lit(True))

    def same(columns: list[str]):
        return [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in columns]

    row = [*HOUR_KEY, *MEASURES]
    hours = accepted.select(*HOUR_KEY).distinct().hint("shuffle_hash")
    nearby = store.select(*[F.col(c).alias(f"stored_{c}") for c in row]).join(hours, same(HOUR_KEY), "left_semi")
    known = accepted.join(stored(row, "known"), same(row), "left").select("file_name", *HOUR_KEY, "known")
    found = known.join(stored(HOUR_KEY, "present"), same(HOUR_KEY), "left")
    fate = F.when(F.col("known"), "known").when(F.col("present"), "changed").otherwise("added")
    fates = found.select("file_name", fate.alias("fate")).unionByName(rejected.select("file_name", F.lit("rejected").alias("fate")))
    counts = [F.count_if(F.col("fate") == f).alias(f) for f in ("rejected", "added", "known", "changed")]
    return fates.groupBy("file_name").agg(F.count("*").alias("lines"), *counts)
