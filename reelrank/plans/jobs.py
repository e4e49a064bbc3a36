"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the service tables as ``<name>.parquet``.  Jobs read
them with explicit schemas, compose operators lazily, and only act eagerly
for bounded scalars (the newest timestamp, a pool of ``k`` ids, row counts
for exact sampling) and for the steps that persist tables or models.
Persisted outputs go to fresh folders under the session's work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.calendar import newest_micros
from reelrank.functions.text import default_stopwords
from reelrank.operators import candidates as C
from reelrank.operators import events as E
from reelrank.operators import items as I
from reelrank.operators import neighbours as N
from reelrank.operators import popularity as P
from reelrank.operators import profiling as PR
from reelrank.operators import similarity as S
from reelrank.operators import validation as V
from reelrank.session import configure, fresh_location, size_shuffles
from reelrank.sources.sinks import export_list_csv, store_table
from reelrank.sources.tables import TABLES, read_csv_table, read_table, table_path


class Inputs:
    """Lazy access to the service tables of one data folder.

    ``replaced`` tables stand in for the stored ones of the same name.  The stored log, the
    largest table, decides how many partitions shuffles start with.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **replaced: DataFrame):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self.replaced = replaced
        self._newest = None
        self._sized = bool(replaced)
        if not replaced:
            size_shuffles(self.spark, 0)

    def table(self, name: str) -> DataFrame:
        if name in self.replaced:
            return self.replaced[name]
        stored = read_table(self.spark, self.data_dir, name)
        if name == "watch_log" and not self._sized:
            # Parquet keeps row counts apart, so no row is read for this.
            size_shuffles(self.spark, stored.count())
            self._sized = True
        return stored

    def replace(self, **tables: DataFrame) -> Inputs:
        """The same inputs with other tables in place of some."""
        return Inputs(self.spark, self.data_dir, **{**self.replaced, **tables})

    def split_log(self, holdout_days: int) -> tuple[Inputs, DataFrame]:
        """Inputs whose log ends ``holdout_days`` before the newest day, and the later rows."""
        cut = F.timestamp_micros(F.lit(E.recent_cutoff_micros(self.newest, holdout_days)))
        early = self.raw_log.where(F.col("datetime") < cut)
        return self.replace(watch_log=early), self.raw_log.where(F.col("datetime") >= cut)

    @property
    def raw_log(self) -> DataFrame:
        return self.table("watch_log")

    @property
    def log(self) -> DataFrame:
        """The cleaned log: one row per id, NaN durations as NULL."""
        return E.clean_log(self.raw_log)

    @property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @property
    def newest(self) -> int | None:
        if self._newest is None:
            self._newest = newest_micros(self.raw_log)
        return self._newest

    @property
    def candidates(self) -> DataFrame:
        return C.load_candidates(self.table("candidates"))


# ------------------------------------------------------------ ingestion

def import_csv_files(spark: SparkSession, csv_dir: str, names: tuple[str, ...] = TABLES) -> str:
    """Load the named ``<name>.csv`` of a folder as typed tables; returns the new data folder.

    All jobs run on the returned folder as on any other.
    """
    configure(spark)
    data_dir = fresh_location(spark, "imported")
    for name in names:
        store_table(read_csv_table(spark, f"{csv_dir}/{name}.csv", name), name,
                    path=table_path(data_dir, name))
    return data_dir


def ingest_watch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated watch log, written as a table and read back."""
    return store_table(Inputs(spark, data_dir).log, "watch_log_clean")


def parse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog (dates and id lists parsed), written as a table."""
    return store_table(I.parse_catalog(Inputs(spark, data_dir).movies), "catalog_typed")


def load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).candidates


def dedupe_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedupe_candidates(Inputs(spark, data_dir).candidates)


def candidate_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.candidate_top_k(C.dedupe_candidates(Inputs(spark, data_dir).candidates), 20)


def candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    top = C.candidate_top_k(C.dedupe_candidates(Inputs(spark, data_dir).candidates), 20)
    return C.collect_ranked(top, "position")


# ------------------------------------------------------------- catalog

def release_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.release_features(Inputs(spark, data_dir).movies)


def publication_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.publication_parts(Inputs(spark, data_dir).movies)


def normalize_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.normalize_description(Inputs(spark, data_dir).movies, default_stopwords())


def item_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return I.item_actors(inp.movies, inp.table("staff"))


def item_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return I.item_directors(inp.movies, inp.table("staff"))


def item_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return I.item_genre_names(inp.movies, inp.table("genres"))


def genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.genre_frequency(Inputs(spark, data_dir).movies)


def genre_frequency_raw_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.genre_frequency_raw_tokens(Inputs(spark, data_dir).movies)


def country_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.country_frequency(Inputs(spark, data_dir).movies)


def combined_text(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return I.combined_text(inp.movies, inp.table("staff"), inp.table("genres"),
                           default_stopwords())


# ------------------------------------------------------------- events

def build_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return store_table(E.event_features(inp.log, inp.newest), "event_features")


def build_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return store_table(E.user_features(E.event_features(inp.log, inp.newest)), "user_features")


def build_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return I.item_features(inp.log, inp.movies, inp.table("staff"), inp.table("genres"),
                           inp.newest, default_stopwords())


def watched_pct_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.watched_pct_fixed(Inputs(spark, data_dir).log, 5400.0)


def warm_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.warm_users(Inputs(spark, data_dir).raw_log, 3)


def warm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return E.warm_events(inp.log, E.warm_users(inp.raw_log, 3))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.user_histories(Inputs(spark, data_dir).log)


def repeat_watch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.repeat_watch_counts(Inputs(spark, data_dir).log)


def top_repeat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.top_pairs(E.repeat_watch_counts(Inputs(spark, data_dir).log), 10)


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return PR.top_titles(inp.log, inp.movies, 100)


def last_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.last_events(Inputs(spark, data_dir).log, 2)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per day, week and 30 days, answered from stored day summaries."""
    return E.active_users(store_table(E.viewer_sketches(Inputs(spark, data_dir).raw_log),
                                      "viewer_sketches"))


def log_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.log_date_range(Inputs(spark, data_dir).raw_log)


# --------------------------------------------------------- item stats

def item_watch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return I.item_watch_counts(inp.log, inp.movies)


def item_daily_watches(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return I.item_daily_watches(inp.log, inp.movies, inp.newest, 7)


def item_watch_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return I.item_watch_timing(inp.log, inp.movies, inp.newest)


def approx_watch_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return I.approx_watch_timing(inp.log, inp.movies, inp.newest)


def popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return I.popularity_rank(inp.log, inp.movies)


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return I.genre_popularity(I.popularity_rank(inp.log, inp.movies),
                              I.genre_frequency(inp.movies))


# --------------------------------------------------------- popularity

def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return P.recent_events(inp.raw_log, 30, inp.newest)


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return P.popular_items(inp.raw_log, 30, 20, inp.newest)


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return P.recommend_popular(inp.table("target_users"),
                               P.popular_items(inp.raw_log, 30, 20, inp.newest))


def recommend_popular_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    pool = P.popular_items(inp.raw_log, 30, 20, inp.newest)
    return P.recommend_popular_unseen(inp.table("target_users"), inp.raw_log, pool, 20)


def fallback_users(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return P.fallback_users(inp.raw_log, inp.table("candidates"))


def popular_fallback_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    pool = P.popular_items(inp.raw_log, 30, 20, inp.newest)
    users = P.fallback_users(inp.raw_log, inp.table("candidates"))
    return P.recommend_popular_unseen(users, inp.raw_log, pool, 20)


def split_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return P.split_known_users(inp.table("target_users"), inp.raw_log)


def popular_recall_at_k(spark: SparkSession, data_dir: str, holdout_days: int = 10,
                        days: int = 30, pool: int = 20, k: int = 20) -> DataFrame:
    """Offline recall of the popular-unseen lists: fit before a cutoff, test after."""
    inp = Inputs(spark, data_dir)
    cut = E.recent_cutoff_micros(inp.newest, holdout_days)
    cut_ts = F.timestamp_micros(F.lit(cut))
    raw = inp.raw_log
    train = raw.where(F.col("datetime") < cut_ts)
    test = raw.where((F.col("datetime") >= cut_ts) & F.col("user_id").isNotNull()
                     & F.col("movie_id").isNotNull())
    train_newest = newest_micros(train)
    top = P.popular_items(train, days, pool, train_newest)
    users = test.select("user_id").distinct()
    lists = P.recommend_popular_unseen(users, train, top, k)
    return P.recall_at_k(lists, test.select("user_id", "movie_id"), k)


# ---------------------------------------------------------- profiling

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return PR.column_profile({t: inp.table(t) for t in TABLES})


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return PR.distinct_counts({"watch_log": inp.raw_log, "movies": inp.movies})


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Inputs(spark, data_dir).raw_log.select("id", "user_id", "movie_id")
    return PR.distinct_counts({"watch_log": raw}, approx=True, rsd=0.01) \
        .select("column_name", F.col("n_distinct").alias("estimate"))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.value_frequencies(Inputs(spark, data_dir).movies,
                                ["year", "genres", "countries"], 40)


def publication_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.publication_calendar(Inputs(spark, data_dir).movies)


def duplicate_log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.duplicate_log_ids(Inputs(spark, data_dir).raw_log)


def duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return PR.duplicate_movies(inp.movies, I.item_directors(inp.movies, inp.table("staff")))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return PR.duplicate_audit(inp.raw_log, inp.movies,
                              I.item_directors(inp.movies, inp.table("staff")))


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults per checked column; the faulty rows are set aside in a table."""
    inp = Inputs(spark, data_dir)
    return V.count_faults(store_table(V.all_faulty_rows({t: inp.table(t) for t in TABLES}),
                                      "faulty_rows"))


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return C.candidate_coverage(inp.candidates, {
        "log": inp.raw_log, "target": inp.table("target_users"),
        "candidate": inp.table("candidates")}, 20)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return PR.numeric_histogram(inp.spark, inp.log, "duration", 100, 0.0, 20000.0)


def watched_pct_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return PR.numeric_histogram(inp.spark, E.event_features(inp.log, inp.newest),
                                "watched_pct", 100, 0.0, 1.0)


def time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return PR.time_histogram(inp.spark, inp.log, 500)


def sorted_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.sorted_preview(Inputs(spark, data_dir).movies, 5)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return PR.catalog_coverage(inp.raw_log, inp.movies)


def out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return PR.out_of_range_rows(inp.log, inp.movies, 20000.0, 1924)


def missing_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.missing_value_rows(Inputs(spark, data_dir).movies)


# --------------------------------------------------- labels and content

def _warm_and_events(inp: Inputs):
    warm = E.warm_users(inp.raw_log, 3)
    return warm, E.warm_events(inp.log, warm)


def _watched_and_unwatched(inp: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Warm users and their watched and unwatched candidate pairs, written once.

    Balancing and splitting count these tables before they sample from them.
    """
    warm = store_table(E.warm_users(inp.raw_log, 3), "warm_users")
    ev = store_table(E.warm_events(inp.log, warm).select("id", "user_id", "movie_id"), "warm_events")
    cands = store_table(C.dedupe_candidates(inp.candidates), "deduped_candidates")
    return (warm, store_table(C.positive_pairs(cands, ev), "positive_pairs"),
            store_table(C.negative_pairs(cands, ev), "negative_pairs"))


def _balanced_examples(inp: Inputs, seed: int) -> DataFrame:
    """Watched pairs and as many unwatched ones, split by user into train and eval."""
    warm, pos, neg = _watched_and_unwatched(inp)
    return C.labelled_pairs(pos, C.balance_negatives(pos, neg, 1.0, seed), C.split_by_user(warm, 0.2, 1))


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    _, ev = _warm_and_events(inp)
    return C.positive_pairs(C.dedupe_candidates(inp.candidates), ev)


def negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    _, ev = _warm_and_events(inp)
    return C.negative_pairs(C.dedupe_candidates(inp.candidates), ev)


def balance_negatives(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    _, pos, neg = _watched_and_unwatched(Inputs(spark, data_dir))
    return C.balance_negatives(pos, neg, 1.0, seed)


def split_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.split_by_user(E.warm_users(Inputs(spark, data_dir).raw_log, 3), 0.2, 1)


def labelled_pairs(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train and eval example sets, written partitioned by split."""
    return store_table(_balanced_examples(Inputs(spark, data_dir), seed), "labelled_pairs", partition_by=["split"]) \
        .select("user_id", "movie_id", "rank", "target", "split")


def time_split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return C.time_split_labels(C.dedupe_candidates(inp.candidates), inp.raw_log, inp.newest, 14)


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Labelled examples in a seeded random order, ready for export."""
    rows = store_table(_balanced_examples(Inputs(spark, data_dir), 42), "labelled_pairs")
    return C.shuffle_rows(rows, seed, ["user_id", "movie_id", "rank", "target", "split"])


def _texts(inp: Inputs) -> DataFrame:
    return I.combined_text(inp.movies, inp.table("staff"), inp.table("genres"),
                           default_stopwords())


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.tfidf(_texts(Inputs(spark, data_dir)))


def similar_movies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """For every movie the ``k`` others most alike in content."""
    return N.similar_movies(tfidf(spark, data_dir), k).drop("scored")


def anchor_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    warm = E.warm_users(inp.raw_log, 3)
    recent = E.last_events(inp.log, 2).join(warm.select("user_id"), "user_id", "left_semi")
    anchors = [r["id"] for r in inp.movies.select("id").orderBy("id").limit(2).collect()]
    a0, a1 = (anchors + anchors)[:2] if anchors else (-1, -1)
    return S.anchor_similarity(recent, S.tfidf(_texts(inp)), (a0, a1))


def recent_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return S.recent_item_similarity(C.dedupe_candidates(inp.candidates),
                                    E.last_events(inp.log, 2), S.tfidf(_texts(inp)))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    from reelrank.operators.ranker import encode_column
    inp = Inputs(spark, data_dir)
    base = inp.movies.select(F.col("id").alias("movie_id"), "name") \
        .join(I.item_directors(inp.movies, inp.table("staff")), "movie_id")
    named = encode_column(base, "name", "name_code")
    coded = encode_column(named, "director", "director_code")
    return coded.select("movie_id", "name_code", "director_code")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    from reelrank.operators.ranker import impute_mode as fill
    inp = Inputs(spark, data_dir)
    # Every column's mode is a pass of its own.
    users = store_table(E.user_features(E.event_features(inp.log, inp.newest)), "user_features")
    cols = ["average_duration", "max_recency", "average_date_weight", "weekend_activity"]
    return fill(users, cols).select("user_id", *cols)


def recommend_by_candidate_rank_lists(spark: SparkSession, data_dir: str,
                                      k: int = 20) -> tuple[DataFrame, str]:
    """Serving lists by external candidate rank plus popular fallback; also exported."""
    inp = Inputs(spark, data_dir)
    top = C.candidate_top_k(C.dedupe_candidates(inp.candidates), k)
    ranked = C.collect_ranked(top, "position")
    pool = P.popular_items(inp.raw_log, 30, 20, inp.newest)
    fallback = P.recommend_popular_unseen(P.fallback_users(inp.raw_log, inp.table("candidates")),
                                          inp.raw_log, pool, k)
    lists = ranked.unionByName(fallback)
    from reelrank.sources.sinks import list_as_text
    rendered = lists.select("user_id", list_as_text("movie_ids").alias("movie_ids"))
    path = export_list_csv(rendered, "recommendations_by_rank")
    return rendered, path


def recommend_by_candidate_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_by_candidate_rank_lists(spark, data_dir)[0]


def clean_catalog(spark: SparkSession, data_dir: str, delete_ids: list[int] | None = None,
                  fixes: dict[str, str] | None = None) -> DataFrame:
    """Repaired catalog, exported with the unchanged log and user histories."""
    inp = Inputs(spark, data_dir)
    cleaned = store_table(I.clean_catalog(inp.movies, delete_ids, fixes), "clean_catalog")
    store_table(inp.raw_log, "clean_catalog_log")
    store_table(E.user_histories(inp.log), "clean_catalog_histories")
    return cleaned
