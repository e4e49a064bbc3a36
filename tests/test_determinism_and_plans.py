"""Seeded sampling ignores partitioning; plans keep work in the JVM and push filters."""

from pyspark.sql import functions as F

from reelrank.functions.ordering import first_in_random_order, global_position
from reelrank.operators import candidates as C
from reelrank.plans import jobs


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sampling_and_split_ignore_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("user_id"),
                                     (F.col("id") % 97).alias("movie_id"))
    a = first_in_random_order(df, 1234, 7, ["user_id", "movie_id"]).where("picked")
    b = first_in_random_order(df.repartition(13), 1234, 7, ["user_id", "movie_id"]).where("picked")
    assert a.count() == 1234 and rows(a) == rows(b)
    split = C.split_by_user(df.select("user_id"), 0.2, 1)
    assert split.where("split = 'eval'").count() == 1000
    assert rows(split) == rows(C.split_by_user(df.select("user_id").repartition(5), 0.2, 1))


def test_global_position_is_exact(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3001).alias("k"))
    ranked = global_position(df, [F.asc("k")], key=F.col("k"), col="pos")
    got = [(r["k"], r["pos"]) for r in ranked.orderBy("pos").collect()]
    assert [p for _, p in got] == list(range(1, 3001))
    assert [k for k, _ in got] == sorted(k for k, _ in got)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_feature_jobs(spark, data_root):
    d = f"{data_root}/sf0.001"
    for job in (jobs.build_item_features, jobs.recommend_popular_unseen, jobs.tfidf,
                jobs.recent_item_similarity, jobs.user_histories):
        plan = plan_text(job(spark, d))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_per_user_limit_runs_before_the_shuffle(spark, data_root):
    plan = plan_text(jobs.last_events(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
