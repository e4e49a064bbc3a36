"""Labelled sets, pair features and generated candidates against the tables they come from."""

import os
from collections import Counter
from types import SimpleNamespace

import pytest

from reelrank.operators import candidates
from reelrank.plans import jobs, service


@pytest.fixture(scope="module")
def folder():
    return os.environ["TEST_DATA_DIR"] + "/sf0.001"


def rows_of(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_balanced_sets(spark, folder):
    pair = ["user_id", "movie_id"]
    watched = rows_of(jobs.positive_pairs(spark, folder), *pair)
    unwatched = rows_of(jobs.negative_pairs(spark, folder), *pair)
    drawn = rows_of(jobs.balance_negatives(spark, folder), *pair)
    assert drawn.total() == min(watched.total(), unwatched.total()) > 0 and drawn <= unwatched
    examples = jobs.labelled_pairs(spark, folder)
    columns = ["user_id", "movie_id", "rank", "target", "split"]
    found = rows_of(examples, *columns)
    assert Counter(r[:2] for r in found.elements() if r[3] == 1) == watched
    splits = rows_of(jobs.split_by_user(spark, folder), "user_id", "split")
    dealt = {user for user, _ in splits}
    assert Counter(r[:2] for r in found.elements() if r[3] == 0) == Counter(
        r for r in drawn.elements() if r[0] in dealt)
    assert {(r[0], r[4]) for r in found} <= set(splits)
    shuffled = [tuple(r) for r in jobs.shuffle_rows(spark, folder).select(*columns).collect()]
    assert Counter(shuffled) == found and shuffled != sorted(shuffled)
    assert shuffled == [tuple(r) for r in jobs.shuffle_rows(spark, folder).select(*columns).collect()]


def test_generated_candidates_are_new_to_their_users(spark, folder):
    found = rows_of(service.generate_candidates(spark, folder, n=7), "user_id", "movie_id", "rank")
    log = spark.read.parquet(f"{folder}/watch_log.parquet")
    assert not {r[:2] for r in found} & set(rows_of(log, "user_id", "movie_id"))
    ranks = {}
    for user, _, rank in found.elements():
        ranks.setdefault(user, []).append(rank)
    assert all(sorted(r) == list(range(1, len(r) + 1)) and len(r) <= 7 for r in ranks.values())
    assert set(ranks) <= {u for u, in rows_of(jobs.warm_users(spark, folder), "user_id")} and ranks


def test_ranked_lists_open_again(spark):
    rows = [(1, 5, 1), (1, 3, 2), (2, 9, 1)]
    ranked = spark.createDataFrame(rows, "user_id long, movie_id long, rank int")
    lists = candidates.collect_ranked(ranked, "rank")
    assert sorted(map(tuple, candidates.explode_ranked(lists).collect())) == sorted(rows)


def test_only_labelled_pairs_get_features(spark, folder, monkeypatch):
    compared, similarity = [], service.S.recent_item_similarity

    def record(pairs, *tables):
        compared.append(rows_of(pairs, "user_id", "movie_id"))
        return similarity(pairs, *tables)

    monkeypatch.setattr(service.S, "recent_item_similarity", record)
    monkeypatch.setattr(service.R, "fit_ranker", lambda rows, **_: SimpleNamespace(save=lambda path: path))
    run = service.train_ranker(service.Inputs(spark, folder))
    labelled = rows_of(run.train.unionByName(run.eval), "user_id", "movie_id")
    assert compared == [labelled] and labelled
