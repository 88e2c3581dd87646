"""Calendar, track and corridor queries against brute-force reference SQL."""

from __future__ import annotations

import pytest
from stormnest.operators import calendar, track


def test_calendar_worked_example(spark):
    cases = spark.createDataFrame(
        [("c", "p", "v", "e", 1, "2020-09-07T00:00:00Z", 12.0, 3.0, 1, [10.0], 0, 3, None)],
        "case_id string, project string, variant string, expname string, track_id bigint, init_time string, "
        "segment_reinit_hours double, segment_length_added double, nests int, dom_width array<double>, "
        "first_segment int, last_segment int, spinup_hours double",
    )
    row = calendar.segment_calendar(cases).filter("segment = 2").first()
    assert str(row.start_ts) == "2020-09-08 00:00:00"
    assert str(row.end_ts) == "2020-09-08 12:00:00"
    assert str(row.pad_start_ts) == "2020-09-07 21:00:00"
    assert str(row.pad_end_ts) == "2020-09-08 15:00:00"
    assert row.label_short == "20200908T0000Z"
