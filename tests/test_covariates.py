"""Calendar columns, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

from sellcast.operators.calendar import calendar, calendar_columns


def test_calendar_columns(spark):
    rows = {r.day: r for r in calendar(spark, dt.date(2020, 12, 28), dt.date(2021, 1, 4)).select("day", *calendar_columns()).collect()}
    monday, sunday = rows[dt.date(2020, 12, 28)], rows[dt.date(2021, 1, 3)]
    assert (monday.dow_sin, monday.dow_cos, monday.quarter_4, monday.quarter_1) == (0.0, 1.0, 1, 0)
    assert (sunday.dow_sin, sunday.dow_cos, sunday.quarter_1) == (-0.781831, 0.62349, 1)
    # week 53 lies on the place of week 1
    assert abs(sunday.week_sin) < 1e-6 and sunday.week_cos == rows[dt.date(2021, 1, 4)].week_cos == 1.0
