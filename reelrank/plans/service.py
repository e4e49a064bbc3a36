"""Model-backed jobs: factor candidates, the re-ranker, and the full service run.

Training the re-ranker needs labels that the features did not see.  The
log is cut at a cutoff (UTC midnight ``holdout_days`` before the newest
day): features, content similarity and warm users come from the rows
before it, and a candidate pair is positive when the user watched the movie
at or after it.  For serving, features are rebuilt on the whole log and the
saved model (with its fitted encoders and fill values) scores every
deduplicated candidate pair.

Fitted models and labelled sets are written to fresh folders under the work
root and read back, so later steps restart from storage, not from lineage.
Every job that needs a model fits it from the data as it is now.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.calendar import newest_micros
from reelrank.functions.text import default_stopwords
from reelrank.operators import candidates as C
from reelrank.operators import events as E
from reelrank.operators import factors as FA
from reelrank.operators import items as I
from reelrank.operators import popularity as P
from reelrank.operators import ranker as R
from reelrank.operators import ranking_factors as RF
from reelrank.operators import rates as CR
from reelrank.operators import similarity as S
from reelrank.plans.jobs import Inputs
from reelrank.session import fresh_location
from reelrank.sources.sinks import export_list_csv, list_as_text, store_table

# Boosted-tree settings of the re-ranker: logistic loss, learning rate 0.2,
# up to 300 trees, 555 bins, at least 30 rows per leaf, row share 0.85.
RANKER_PARAMS = dict(max_iter=300, step=0.2, max_depth=5, max_bins=555,
                     min_rows_per_leaf=30, subsample=0.85, seed=42)

# Re-ranker settings that are compared: trees, depth, learning rate.
TUNED_SETTINGS = tuple((trees, depth, step) for depth, step in ((5, 0.2), (3, 0.1))
                       for trees in (5, 20))

# Factor model settings: 64 latent factors, fixed seed.
FACTOR_PARAMS = dict(rank=64, max_iter=10, reg=0.1, alpha=1.0, seed=42)


# ------------------------------------------------------------- factors

@dataclass
class FactorRun:
    model_path: str
    index: DataFrame
    matrix: DataFrame


def factor_tables(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    """The stored interaction matrix and id index that factor models of a log are fitted on."""
    return (store_table(FA.interaction_matrix(inp.log), "interaction_matrix"),
            store_table(FA.index_ids(inp.raw_log), "id_index"))


def fit_factor_model(inp: Inputs, tables: tuple[DataFrame, DataFrame] | None = None,
                     **params) -> FactorRun:
    """Fit ALS on the whole cleaned log and save the model with its id index.

    ``tables``: the log's :func:`factor_tables`, if several models share them.
    """
    p = {**FACTOR_PARAMS, **params}
    spark = inp.spark
    matrix, index = tables or factor_tables(inp)
    model = FA.fit_factors(matrix, index, **p)
    path = fresh_location(spark, "factor_model")
    model.write().save(path)
    return FactorRun(path, index, matrix)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.interaction_matrix(Inputs(spark, data_dir).log)


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.index_ids(Inputs(spark, data_dir).raw_log)


def fit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent factors of users and movies with a positive pair, from the saved model."""
    from pyspark.ml.recommendation import ALSModel
    inp = Inputs(spark, data_dir)
    run = fit_factor_model(inp)
    return FA.factor_table(ALSModel.load(run.model_path), run.index, run.matrix)


def fit_ranking_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors learned from order; the stored table is the model and scores like the result."""
    return store_table(RF.fit_ranking_factors(FA.interaction_matrix(Inputs(spark, data_dir).log)),
                       "ranking_factor_model")


def _seen_pairs(log: DataFrame) -> DataFrame:
    return (log.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .select("user_id", "movie_id").distinct())


def factor_candidates(inp: Inputs, n: int = 100, **params) -> DataFrame:
    """Top ``n`` unseen movies per warm user by a factor model of the inputs' log."""
    from pyspark.ml.recommendation import ALSModel
    run = fit_factor_model(inp, **params)
    warm = E.warm_users(inp.raw_log, 3)
    return FA.score_top_n(ALSModel.load(run.model_path), run.index, warm,
                          _seen_pairs(inp.raw_log), n)


def score_factor_top_n(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return factor_candidates(Inputs(spark, data_dir), n)


def generate_candidates(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Factor-model candidates for every warm user, written as a table."""
    return store_table(score_factor_top_n(spark, data_dir, n), "generated_candidates")


# -------------------------------------------------------------- ranker

def _feature_tables(log: DataFrame, raw_log: DataFrame, inp: Inputs, cands: DataFrame):
    """User, item and similarity features computed from one (possibly cut) log."""
    newest = newest_micros(raw_log)
    # User and item features are written once: the item table feeds both
    # the pair rows and, through its cleaned text columns, content vectors.
    users = store_table(E.user_features(E.event_features(log, newest)), "pair_user_features")
    items = store_table(I.item_features(log, inp.movies, inp.table("staff"),
                                        inp.table("genres"), newest, default_stopwords()),
                        "pair_item_features")
    sims = S.recent_item_similarity(cands, E.last_events(log, 2),
                                    S.tfidf(I.combined_text_of(items)))
    return users, items, sims


@dataclass
class RankerRun:
    model_path: str
    train: DataFrame
    eval: DataFrame


@dataclass
class PastView:
    """What was known ``holdout_days`` before the newest day, and the candidate pairs."""

    raw_log: DataFrame
    log: DataFrame
    candidates: DataFrame


def past_view(inp: Inputs, holdout_days: int) -> PastView:
    """The log before the cutoff and the candidates, written once for all that reads them.

    They feed many branches (user, item and similarity features, balancing counts, the
    split); no branch repeats the deduplicating shuffles, and the lineage restarts from
    storage.
    """
    cut = F.timestamp_micros(F.lit(E.recent_cutoff_micros(inp.newest, holdout_days)))
    early_raw = inp.raw_log.where(F.col("datetime") < cut)
    return PastView(early_raw, store_table(E.clean_log(early_raw), "ranker_early_log"),
                    store_table(C.dedupe_candidates(inp.candidates), "ranker_candidates"))


def balanced_labels(inp: Inputs, past: PastView, users: DataFrame, holdout_days: int,
                    seed: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of ``users`` watched after the cutoff, and as many that were not."""
    labels = store_table(
        C.time_split_labels(past.candidates, inp.raw_log, inp.newest, holdout_days)
        .join(users.select("user_id"), "user_id", "left_semi"), "ranker_labels")
    R.check_both_classes(labels)
    pos = labels.where(F.col("target") == 1)
    return pos, C.balance_negatives(pos, labels.where(F.col("target") == 0), 1.0, seed)


def train_ranker(inp: Inputs, holdout_days: int = 14, seed: int = 42, **params) -> RankerRun:
    """Label, balance, split, attach features, write the sets and fit the ranker.

    Only labelled pairs get features: they are a small part of all candidates.
    """
    past = past_view(inp, holdout_days)
    warm = store_table(E.warm_users(past.log, 3), "ranker_warm_users")
    pos, neg = balanced_labels(inp, past, warm, holdout_days, seed)
    rows = store_table(C.labelled_pairs(pos, neg, C.split_by_user(warm, 0.2, 1)), "labelled_pairs")
    features = _feature_tables(past.log, past.raw_log, inp, rows)
    stored = store_table(R.pair_features(rows, *features), "labelled_features",
                         partition_by=["split"])
    train = stored.where(F.col("split") == "train")
    ranker = R.fit_ranker(train, **{**RANKER_PARAMS, **params})
    return RankerRun(ranker.save(fresh_location(inp.spark, "ranker_model")), train,
                     stored.where(F.col("split") == "eval"))


def tune_reranker(spark: SparkSession, data_dir: str, folds: int = 5, holdout_days: int = 14,
                  seed: int = 42, settings: tuple = TUNED_SETTINGS) -> DataFrame:
    """Mean log loss of every setting over folds of users; the best is fitted and saved."""
    inp = Inputs(spark, data_dir)
    past = past_view(inp, holdout_days)
    pos, neg = balanced_labels(inp, past, E.warm_users(inp.raw_log, 3), holdout_days, seed)
    pairs = store_table(pos.unionByName(neg), "labelled_pairs")
    rows = store_table(R.pair_features(pairs, *_feature_tables(
        past.log, past.raw_log, inp, pairs)), "tuning_pairs")
    losses = R.cross_validate(rows, settings, folds, seed)
    ranked = sorted(settings, key=lambda s: losses[s])
    trees, depth, rate = ranked[0]
    R.fit_fixed(rows, max_iter=trees, max_depth=depth, step=rate).save(
        fresh_location(spark, "tuned_ranker"))
    n = rows.count()
    return spark.createDataFrame(
        [(*setting, n, losses[setting], i) for i, setting in enumerate(ranked, 1)],
        "trees int, depth int, learning_rate double, n_pairs long, log_loss double, rank int")


def category_watch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The re-ranker's categories as watch rates among other users, for all labelled pairs.

    The rates over all pairs are written as a table of their own, for scoring.
    """
    inp = Inputs(spark, data_dir)
    labels = store_table(C.time_split_labels(C.dedupe_candidates(inp.candidates), inp.raw_log,
                                             inp.newest, 14), "rate_labels")
    pairs = labels.select("user_id", "movie_id", "target").join(
        store_table(CR.user_folds(labels), "rate_folds"), "user_id")
    movies = store_table(I.category_values(inp.movies, inp.table("staff"), inp.table("genres")),
                         "category_values")
    rates = CR.value_rates(pairs, movies, R.CATEGORICAL)
    store_table(rates.where(F.col("fold") == CR.ALL_PAIRS).drop("fold"), "category_watch_rates")
    return CR.category_rates(pairs, movies, rates, R.CATEGORICAL).select(
        "user_id", "movie_id", "target", "fold", *R.CATEGORICAL)


def fit_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch probability of every training pair from the saved, reloaded model."""
    inp = Inputs(spark, data_dir)
    run = train_ranker(inp)
    model = R.Ranker.load(run.model_path)
    return R.score(model, run.train, ["user_id", "movie_id", "target"]) \
        .withColumn("target", F.col("target").cast("int"))


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 model features of every deduplicated candidate pair (whole log)."""
    inp = Inputs(spark, data_dir)
    # Several features read the log and the candidates: copies are dropped once.
    log = store_table(inp.log, "watch_log_clean")
    cands = store_table(C.dedupe_candidates(inp.candidates), "serving_candidates")
    users, items, sims = _feature_tables(log, inp.raw_log, inp, cands)
    return R.pair_features(cands, users, items, sims).select(
        "user_id", "movie_id", *R.MODEL_FEATURES)


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability for every deduplicated candidate pair, features from the whole log."""
    inp = Inputs(spark, data_dir)
    run = train_ranker(inp)
    rows = pair_features(spark, data_dir)
    return R.score(R.Ranker.load(run.model_path), rows, ["user_id", "movie_id"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = train_ranker(Inputs(spark, data_dir))
    return R.feature_importance(R.Ranker.load(run.model_path))


def evaluate_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    run = train_ranker(Inputs(spark, data_dir))
    scored = R.score(R.Ranker.load(run.model_path), run.eval, ["target"])
    return R.log_loss(scored).select(F.col("n_eval").cast("long"), "log_loss")


def train_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the trained re-ranker with its eval log loss."""
    run = train_ranker(Inputs(spark, data_dir))
    model = R.Ranker.load(run.model_path)
    loss = R.log_loss(R.score(model, run.eval, ["target"])).select("log_loss").first()[0]
    return R.feature_importance(model).select(
        "feature", "importance", F.lit(loss).cast("double").alias("eval_log_loss"))


# --------------------------------------------------------- whole service

def rank_by_probability(scored: DataFrame, cands: DataFrame, k: int = 20) -> DataFrame:
    """Each user's top ``k`` candidates by probability (ties: candidate rank, movie id)."""
    w = Window.partitionBy("user_id").orderBy(F.desc("probability"), F.asc("rank"),
                                              F.asc("movie_id"))
    top = (scored.join(cands, ["user_id", "movie_id"])
           .withColumn("position", F.row_number().over(w)).where(F.col("position") <= k))
    return C.collect_ranked(top, "position")


def ranked_lists(inp: Inputs, model_path: str, k: int = 20) -> DataFrame:
    """Write the feature tables of the whole log and rank each user's candidates."""
    clean = store_table(inp.log, "watch_log_clean")
    events = store_table(E.event_features(clean, inp.newest), "event_features")
    users = store_table(E.user_features(events), "user_features")
    items = store_table(I.item_features(clean, inp.movies, inp.table("staff"),
                                        inp.table("genres"), inp.newest, default_stopwords()),
                        "item_features")
    # Serving features come from the tables just written, not recomputed.
    cands = store_table(C.dedupe_candidates(inp.candidates), "serving_candidates")
    sims = S.recent_item_similarity(cands, E.last_events(clean, 2),
                                    S.tfidf(I.combined_text_of(items)))
    rows = R.pair_features(cands, users, items, sims).select(
        "user_id", "movie_id", *R.MODEL_FEATURES)
    scored = R.score(R.Ranker.load(model_path), rows, ["user_id", "movie_id"])
    return rank_by_probability(scored, cands, k)


def popular_lists(inp: Inputs, users: DataFrame, k: int = 20) -> DataFrame:
    """Recently popular movies that each of the given users has not watched."""
    pool = P.popular_items(inp.raw_log, 30, 20, inp.newest)
    return P.recommend_popular_unseen(users, inp.raw_log, pool, k)


def _export(lists: DataFrame) -> None:
    export_list_csv(lists.select("user_id", list_as_text("movie_ids").alias("movie_ids")),
                    "recommendations_csv")


def recommend_all(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The whole service run; returns (user_id, movie_ids) and exports a list file."""
    inp = Inputs(spark, data_dir)
    generate_candidates(spark, data_dir)
    ranked = ranked_lists(inp, train_ranker(inp).model_path, k)
    fallback = popular_lists(inp, P.fallback_users(inp.raw_log, inp.table("candidates")), k)
    result = store_table(ranked.unionByName(fallback), "recommendations")
    _export(result)
    return result


def _with_generated(inp: Inputs, n: int = 100) -> Inputs:
    """Inputs whose candidate table is generated from their own log."""
    found = store_table(factor_candidates(inp, n), "generated_candidates")
    return inp.replace(candidates=found.withColumnRenamed("rank", "rank_sasrec"))


def train_on_generated(inp: Inputs, holdout_days: int = 14) -> RankerRun:
    """Train the re-ranker on candidates generated from the log before its labels' cutoff."""
    early, _ = inp.split_log(holdout_days)
    return train_ranker(inp.replace(candidates=_with_generated(early).table("candidates")),
                        holdout_days)


def recommend_from_log(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The whole service run without an external candidate table, exported as a list file.

    ``source`` tells whether a user's list comes from the model or is the popular fallback.
    """
    inp = Inputs(spark, data_dir)
    run = train_on_generated(inp)
    inp = _with_generated(inp)
    ranked = ranked_lists(inp, run.model_path, k).withColumn("source", F.lit("model"))
    fallback = popular_lists(inp, P.fallback_users(inp.raw_log, inp.table("candidates")), k)
    lists = ranked.unionByName(fallback.withColumn("source", F.lit("popular")))
    result = store_table(lists.select("user_id", "source", "movie_ids"), "recommendations")
    _export(result)
    return result


# ------------------------------------------------------ offline quality

def service_recall_at_k(spark: SparkSession, data_dir: str, holdout_days: int = 10,
                        k: int = 20) -> DataFrame:
    """Recall of the served lists and of the popular fallback on held-out days.

    One row per source of candidates: the external table, or generated from the log.
    Everything is learned from the log before the held-out days.
    """
    inp, later = Inputs(spark, data_dir).split_log(holdout_days)
    truth = later.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()) \
        .select("user_id", "movie_id").distinct()
    users = truth.select("user_id").distinct()
    popular = store_table(popular_lists(inp, users, k), "held_out_popular_lists")
    fallback = P.recall_at_k(popular, truth, k).select(
        F.col("recall_at_k").alias("fallback_recall"))
    out = None
    for source in ("external", "generated"):
        run = train_ranker(inp) if source == "external" else train_on_generated(inp)
        served = inp if source == "external" else _with_generated(inp)
        ranked = store_table(ranked_lists(served, run.model_path, k)
                             .join(users, "user_id", "left_semi"), "held_out_lists")
        lists = ranked.unionByName(popular.join(ranked, "user_id", "left_anti"))
        row = P.recall_at_k(lists, truth, k).select(
            F.lit(source).alias("source"), "users",
            ranked.select(F.count(F.lit(1))).scalar().alias("ranked_users"),
            F.col("recall_at_k").alias("service_recall"), fallback.scalar().alias("fallback_recall"))
        out = row if out is None else out.unionByName(row)
    return out


#: Factor model settings that are compared: factors, iterations, weight of watched pairs.
FACTOR_SETTINGS = ((64, 10, 1.0), (64, 10, 20.0), (16, 10, 20.0))


def factor_recall_at_k(spark: SparkSession, data_dir: str, holdout_days: int = 10,
                       k: int = 100, settings=FACTOR_SETTINGS) -> DataFrame:
    """Recall of factor candidates on held-out days, per model setting.

    Counted over warm users who later watched a movie that was new to them.
    """
    inp, later = Inputs(spark, data_dir).split_log(holdout_days)
    truth = store_table(
        later.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id").distinct()
        .join(E.warm_users(inp.raw_log, 3), "user_id", "left_semi")
        .join(_seen_pairs(inp.raw_log), ["user_id", "movie_id"], "left_anti"), "held_out_new_movies")
    tables = factor_tables(inp)
    out = None
    for factors, iterations, confidence in settings:
        found = factor_candidates(inp, k, tables=tables, rank=factors, max_iter=iterations,
                                  alpha=confidence)
        row = P.recall_at_k(C.collect_ranked(found, "rank"), truth, k).select(
            F.lit(factors).alias("factors"), F.lit(iterations).alias("iterations"),
            F.lit(float(confidence)).alias("confidence"), "users", "recall_at_k")
        row = store_table(row, "factor_recall")
        out = row if out is None else out.unionByName(row)
    return out
