"""Forecasts on steady growth, on later changes and on a whole history."""

from statistics import median

from pyspark.sql import functions as F

from tubewatch.operators import forecast
from tubewatch.sources.tables import history

# Made-up videos: "a" gains 10 views an hour, "b" was crawled once before the last week.
ROWS = [("a", d, 1000 + 240 * d) for d in range(15)] + [("b", 2, 50), ("b", 14, 90), ("c", 14, 7), (None, 3, 1)]


def _history(spark, rows):
    return spark.createDataFrame(rows, "video_id string, day int, views long").select(
        "video_id", F.timestamp_seconds(F.col("day") * 86_400 + 1_700_000_000).alias("timestamp"), "views")


def test_steady_growth_is_continued(spark):
    got = {r["video_id"]: r for r in forecast.views_forecast(_history(spark, ROWS)).collect()}
    assert set(got) == {"a", "b"}
    assert abs(got["a"]["forecast_views"] - got["a"]["actual_views"]) < 1e-3
    assert got["b"]["forecast_views"] == got["b"]["last_views"] == 50
    coming = {r["video_id"]: r["forecast_views"] for r in forecast.coming_views(_history(spark, ROWS)).collect()}
    assert abs(coming["a"] - (1000 + 240 * 21)) < 1e-3 and set(coming) == {"a", "b", "c"}


def test_later_views_do_not_leak(spark):
    changed = [(v, d, n * 9 if d > 7 else n) for v, d, n in ROWS]
    one, two = ({r["video_id"]: r["forecast_views"] for r in forecast.views_forecast(_history(spark, rows)).collect()}
                for rows in (ROWS, changed))
    assert one == two


def test_better_than_standing_still(spark, sf001):
    rows = forecast.views_forecast(history(spark, sf001)).collect()
    missed = median(abs(r["forecast_views"] - r["actual_views"]) for r in rows)
    assert missed <= median(abs(r["last_views"] - r["actual_views"]) for r in rows) / 2


def test_no_rows(spark):
    assert forecast.views_forecast(_history(spark, ROWS).limit(0)).count() == 0
