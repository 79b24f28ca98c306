from datetime import datetime

import pytest

from reelrank.plans import trends
from table_checks import assert_same_rows, tables_dir


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_trending_movies(spark, which):
    d = tables_dir(which)
    assert_same_rows(trends.trending_movies(spark, d), trends.TRENDING_MOVIES_SQL, d)


def test_missing_week_and_late_events(spark):
    # Made-up events: film 1 rests for a week, one event comes twice and one comes months late.
    day = lambda month, d: datetime(2026, month, d, 12)
    rows = [(1, 1, day(6, 1), day(6, 1)), (2, 1, day(6, 7), day(6, 7)), (2, 1, day(6, 14), day(6, 9)), (3, 1, day(6, 15), day(6, 15)),
            (4, 1, day(6, 21), day(12, 1)), (5, 1, day(6, 22), day(6, 22)), (6, 1, None, day(6, 22))]
    events = spark.createDataFrame(rows, "event_id long, movie_id long, rated_at timestamp, received_at timestamp")
    got = sorted((r.week_start.day, r.events, r.previous_events) for r in trends.weekly_growth(events).collect())
    assert got == [(1, 2, 0), (8, 0, 2), (15, 2, 0), (22, 1, 2), (29, 0, 1)]
