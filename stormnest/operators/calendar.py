"""Segment calendars: a case's run cut into numbered, padded time windows.

Segment ``k`` of a case starts ``floor(k * H)`` whole hours after the case's
start and ends ``floor((k + 1) * H)`` hours after it (``H`` = reinit hours).
Windows are closed at both ends, so a snapshot on a boundary serves both
neighbouring segments. The padded window widens both ends by the configured
padding, which may be fractional.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormnest.functions import timefmt as tf

CASE_COLUMNS = [
    "case_id", "project", "variant", "expname", "track_id", "init_ts", "reinit_hours",
    "pad_hours", "nests", "dom_width", "first_segment", "last_segment", "spinup_hours",
]


def parse_cases(storm_cases: DataFrame) -> DataFrame:
    """Typed case rows; cases whose start time does not parse are dropped."""
    return (
        storm_cases.select(
            "case_id", "project", "variant", "expname", "track_id",
            tf.parse_init_time(F.col("init_time")).alias("init_ts"),
            F.col("segment_reinit_hours").alias("reinit_hours"),
            F.coalesce(F.col("segment_length_added"), F.lit(0.0)).alias("pad_hours"),
            "nests", "dom_width", "first_segment", "last_segment",
            F.coalesce(F.col("spinup_hours"), F.lit(0.0)).alias("spinup_hours"),
        ).filter(F.col("init_ts").isNotNull())
    )


def segment_bounds(k, init_ts, reinit_hours):
    start = tf.add_whole_hours(init_ts, F.floor(k * reinit_hours))
    end = tf.add_whole_hours(init_ts, F.floor((k + 1) * reinit_hours))
    return start, end


def segments(cases: DataFrame) -> DataFrame:
    """One row per case and segment with every case column kept (input: parse_cases)."""
    seq = F.when(
        F.col("last_segment") >= F.col("first_segment"),
        F.sequence(F.col("first_segment"), F.col("last_segment")),
    ).otherwise(F.array().cast("array<int>"))
    df = cases.select("*", F.explode(seq).alias("segment"))
    start, end = segment_bounds(F.col("segment"), F.col("init_ts"), F.col("reinit_hours"))
    return (
        df.withColumn("start_ts", start)
          .withColumn("end_ts", end)
          .withColumn("pad_start_ts", tf.add_hours(F.col("start_ts"), -F.col("pad_hours")))
          .withColumn("pad_end_ts", tf.add_hours(F.col("end_ts"), F.col("pad_hours")))
    )


def segment_calendar(storm_cases: DataFrame) -> DataFrame:
    """Numbered segments of every case with padded windows and time labels."""
    seg = segments(parse_cases(storm_cases))
    return seg.select(
        "case_id",
        F.col("segment").cast("int").alias("segment"),
        "start_ts", "end_ts", "pad_start_ts", "pad_end_ts",
        F.timestamp_add("MINUTE", F.lit(5), F.col("start_ts")).alias("test_end_ts"),
        tf.label(F.col("start_ts"), tf.LABEL_ISO).alias("label_iso"),
        tf.label(F.col("start_ts"), tf.LABEL_SHORT).alias("label_short"),
        tf.label(F.col("start_ts"), tf.LABEL_LONG).alias("label_long"),
    )


def drop_spinup(storm_cases: DataFrame) -> DataFrame:
    """Segments starting at or after ``init + spinup_hours``, with the first one kept."""
    seg = segments(parse_cases(storm_cases))
    kept = seg.filter(F.col("start_ts") >= tf.add_hours(F.col("init_ts"), F.col("spinup_hours")))
    w = Window.partitionBy("case_id")
    return kept.select(
        "case_id", "segment", "start_ts", F.min("segment").over(w).alias("first_kept")
    )


def candidate_segments(hours_since_init, reinit_hours, pad_hours, first, last):
    """Segment numbers whose padded window may hold a time ``hours_since_init``.

    A superset that the exact ``between`` test then narrows; it lets interval
    joins run as equi-joins on ``(case, segment)``.
    """
    lo = F.greatest(F.floor((hours_since_init - pad_hours) / reinit_hours) - 2, first.cast("long"))
    hi = F.least(F.ceil((hours_since_init + pad_hours + 1) / reinit_hours) + 1, last.cast("long"))
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def assign_to_segments(
    events: DataFrame, cases: DataFrame, case_key: str, ts_col: str, padded: bool
) -> DataFrame:
    """Interval join: each event row paired with every segment window holding it.

    ``events`` carries ``case_key`` (a column of ``cases``, such as track_id or
    expname) and ``ts_col``. Windows are closed at both ends; ``padded``
    selects the padded window. Runs as a join on ``case_key`` to the small case
    table, an explode of candidate segment numbers, and an equi-join to the
    calendar on ``(case_id, segment)``.
    """
    case_cols = cases.select(
        case_key, "case_id", "init_ts", "reinit_hours", "pad_hours", "first_segment", "last_segment"
    )
    pad = F.col("pad_hours") if padded else F.lit(0.0)
    hrs = tf.hours_between(F.col(ts_col), F.col("init_ts"))
    with_case = events.join(case_cols, on=case_key, how="inner")
    cand = with_case.withColumn(
        "segment",
        F.explode(candidate_segments(hrs, F.col("reinit_hours"), pad, F.col("first_segment"),
                                     F.col("last_segment")).cast("array<int>")),
    ).drop("init_ts", "reinit_hours", "pad_hours", "first_segment", "last_segment")
    cal = segments(cases).select(
        "case_id", F.col("segment").cast("int").alias("segment"),
        F.col("pad_start_ts" if padded else "start_ts").alias("_lo"),
        F.col("pad_end_ts" if padded else "end_ts").alias("_hi"),
    )
    return (cand.join(cal, on=["case_id", "segment"], how="inner")
                .filter((F.col(ts_col) >= F.col("_lo")) & (F.col(ts_col) <= F.col("_hi")))
                .drop("_lo", "_hi"))
