"""Factors learned from order, and viewer counts from day summaries."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import ranking_factors
from reelrank.operators.events import active_users, viewer_sketches
from reelrank.plans import jobs
from reelrank.sources.tables import read_table


def order_quality(score, liked, seen):
    """Share of (watched, unwatched) pairs in the right order, averaged over users."""
    out = []
    for row, own, known in zip(score, liked, seen):
        if own.any() and not known.all():
            above = np.sign(row[own][:, None] - row[~known][None, :])
            out.append((above + 1).mean() / 2)
    return np.mean(out)


@pytest.mark.parametrize("blocks", [(200_000, 50_000), (500, 30)])
def test_order_is_learned_in_one_block_or_many(spark, monkeypatch, blocks):
    monkeypatch.setattr(ranking_factors, "PAIRS_PER_BLOCK", blocks[0])
    monkeypatch.setattr(ranking_factors, "MOVIES_PER_PART", blocks[1])
    # Made-up tastes: users watch mostly movies of their own group, and movie 0 is popular with all.
    rng = np.random.default_rng(3)
    seen, liked = np.zeros((120, 60), bool), np.zeros((120, 60), bool)
    for user in range(120):
        chance = np.where(np.arange(60) % 4 == user % 4, 0.5, 0.05)
        chance[0] = 0.9
        seen[user] = rng.random(60) < chance
        liked[user] = seen[user] & (rng.random(60) < 0.95)
    rows = [(int(u), int(m), 60.0 if liked[u, m] else 0.0) for u, m in np.argwhere(seen)]
    matrix = spark.createDataFrame(rows, "user_id long, movie_id long, weight double").repartition(3)
    fit = {"rank": 8, "rounds": 2, "epochs": 4}
    found = ranking_factors.fit_ranking_factors(matrix, **fit).collect()
    sides = {k: {r["id"]: r for r in found if r["kind"] == k} for k in ("user", "movie")}
    assert set(sides["movie"]) == set(np.flatnonzero(liked.any(0)))
    assert set(sides["user"]) == set(np.flatnonzero(liked.any(1)))
    assert {r["bias"] for r in sides["user"].values()} == {0.0}
    users, movies = (np.array([sides[k][i]["factors"] for i in sorted(sides[k])]) for k in ("user", "movie"))
    bias = np.array([sides["movie"][i]["bias"] for i in sorted(sides["movie"])])
    assert np.isfinite(users).all() and np.isfinite(movies).all()
    popular = np.tile(liked.sum(0), (120, 1))
    assert order_quality(users @ movies.T + bias, liked, seen) > order_quality(popular, liked, seen) + 0.05
    again = ranking_factors.fit_ranking_factors(matrix.repartition(5), **fit)
    assert {(r["kind"], r["id"], *r["factors"]) for r in again.collect()} == {
        (r["kind"], r["id"], *r["factors"]) for r in found}


def test_blocks_fill_up_before_they_multiply():
    assert [ranking_factors.block_count(n) for n in (0, 200_000, 200_001, 50_000_000, 300_000_000)] == [
        1, 1, 2, 32, 150]


def test_viewers_of_any_range_within_five_percent(spark, data_root):
    log = read_table(spark, f"{data_root}/sf0.01", "watch_log")
    seen = {}
    for r in log.where("datetime is not null and user_id is not null").select(
            F.to_date("datetime").alias("day"), "user_id").distinct().collect():
        seen.setdefault(r["day"], set()).add(r["user_id"])
    found = {r["day"]: r for r in jobs.active_users(spark, f"{data_root}/sf0.01").collect()}
    first, last = min(seen), max(seen)
    assert sorted(found) == [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    for day, row in found.items():
        for n in (1, 7, 30):
            exact = len(set().union(*[seen.get(day - dt.timedelta(i), set()) for i in range(n)]))
            assert abs(row[f"users_{n}"] - exact) <= max(1, 0.05 * exact)


def test_days_without_viewers_and_copies(spark):
    rows = [("2023-01-01 23:59:59", 1), ("2023-01-01 10:00:00", 1), ("2023-01-10 00:00:00", 2), (None, 3),
            ("2023-02-01 00:00:00", None)]
    log = spark.createDataFrame(rows, "t string, user_id long").select(
        F.col("t").cast("timestamp").alias("datetime"), "user_id")
    found = active_users(viewer_sketches(log.union(log))).orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 1, 1)] + [(0, 1, 1)] * 6 + [(0, 0, 1)] * 2 + [(1, 1, 2)]
    assert active_users(viewer_sketches(log.where("false"))).count() == 0
