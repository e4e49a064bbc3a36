"""Histogram bins follow their edge definition exactly; cosines equal a brute-force dot product."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from reelrank.operators.profiling import equal_width_bin, numeric_histogram


def brute_bin(v, lo, width, bins):
    """Bin by comparing against each bin's edges, as the definition states."""
    if v == lo + bins * width:
        return bins
    for i in range(1, bins + 1):
        if lo + (i - 1) * width <= v < lo + i * width:
            return i
    return None


def test_bins_on_edges_follow_the_comparisons(spark):
    # Two-decimal shares sit exactly on 0.01-wide edges, where dividing by
    # the width lands one bin low (0.29 / 0.01 is just under 29).
    values = [round(i / 100, 2) for i in range(0, 101)] + [0.005, 0.2899999, 0.999]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["v"]: r["b"] for r in
           df.select("v", equal_width_bin(F.col("v"), 0.0, 0.01, 100).alias("b")).collect()}
    for v in values:
        assert got[v] == brute_bin(v, 0.0, 0.01, 100), v
    assert got[0.29] == 30 and got[1.0] == 100 and got[0.0] == 1


def test_histogram_keeps_empty_bins_and_drops_outside(spark):
    rows = [(0.0,), (0.5,), (0.5,), (1.0,), (-0.1,), (1.5,), (None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    hist = {r["bin"]: r["n"] for r in numeric_histogram(spark, df, "x", 4, 0.0, 1.0).collect()}
    assert hist == {1: 1, 2: 0, 3: 2, 4: 1}


def test_epoch_day_axis_crosses_new_year(spark):
    import datetime as dt
    import statistics

    from reelrank.functions.calendar import newest_micros
    from reelrank.operators.items import item_watch_timing

    days = ["2022-12-25", "2022-12-30", "2022-12-31", "2023-01-01", "2023-01-02", "2023-01-02"]
    log = spark.createDataFrame(
        [(i, dt.datetime.fromisoformat(d + "T10:00:00"), 1, 7, 60.0) for i, d in enumerate(days)],
        "id bigint, datetime timestamp, user_id bigint, movie_id bigint, duration double")
    movies = spark.createDataFrame([(7,), (8,)], "id bigint")
    newest = newest_micros(log)
    got = {r["movie_id"]: r for r in item_watch_timing(log, movies, newest, "epoch_day").collect()}
    epoch = sorted((dt.date.fromisoformat(d) - dt.date(1970, 1, 1)).days for d in days)
    last = epoch[-1]
    assert got[7]["watch_ts_quantile_95_diff"] == last - epoch[round(0.95 * (len(epoch) - 1))]
    assert got[7]["watch_ts_median_diff"] == last - epoch[round(0.5 * (len(epoch) - 1))]
    assert abs(got[7]["watch_ts_std"] - statistics.stdev(epoch)) < 1e-9
    assert got[8]["watch_ts_median_diff"] == 0 and got[8]["watch_ts_std"] == 0.0
    by_doy = {r["movie_id"]: r for r in item_watch_timing(log, movies, newest).collect()}
    assert by_doy[7]["watch_ts_quantile_95_diff"] < 0 <= got[7]["watch_ts_quantile_95_diff"]


def test_weekday_follows_the_requested_time_zone(spark):
    import datetime as dt

    from reelrank.operators.events import event_features

    # Sunday 23:30 UTC is already Monday 02:30 in Moscow (UTC+3).
    log = spark.createDataFrame(
        [(1, dt.datetime(2023, 1, 1, 23, 30), 1, 7, 60.0)],
        "id bigint, datetime timestamp, user_id bigint, movie_id bigint, duration double")
    utc = event_features(log).first()
    moscow = event_features(log, tz="Europe/Moscow").first()
    assert (utc["weekday"], utc["is_weekend"]) == (6, True)
    assert (moscow["weekday"], moscow["is_weekend"]) == (0, False)
    assert utc["recency"] == moscow["recency"] == 0
