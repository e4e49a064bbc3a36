"""A small hand-made service data set with known answers (made up for the tests)."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc


def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


LOG = [
    (1, "2023-05-01 10:00:00", 10, 4, 100.0),
    (2, "2023-05-13 00:00:00", 30, 4, 200.0),
    (3, "2023-06-03 12:00:00", 10, 1, 50.0),
    (4, "2023-06-04 12:00:00", 20, 1, 400.0),
    (5, "2023-06-05 12:00:00", 20, 2, None),
    (6, "2023-06-06 12:00:00", 20, 1, 800.0),
    (7, "2023-06-07 12:00:00", 40, 99, 250.0),
    (8, "2023-06-08 12:00:00", 30, 1, 600.0),
    (9, "2023-06-11 23:00:00", 10, 2, 1200.0),
    (10, "2023-06-12 01:00:00", 10, 2, 0.0),
]

MOVIES = [
    (1, "Alpha", "1979-12-31", "Кот и пёс!", "[2, 1, 3]", "2023-01-02", "[1, 2]", "[7]"),
    (2, "Beta", "1980-01-01", None, "[1]", None, "[2, 1]", "[7, 8]"),
    (3, "Gamma", "2020-01-01", "Кот", "oops", "2023-03-05", "[1]", None),
    (4, "Delta", "2019-06-01", "Море", "[3, 4]", "2022-03-01", "[1, 9]", "[7]"),
]

STAFF = [(1, "Ann Lee", "actor"), (2, "Bo O'Neil", "actor"), (3, "Cy Roe", "director"),
         (4, "Di Fox", "director")]
GENRES = [(1, "Drama"), (2, "Sci-Fi")]
COUNTRIES = [(7, "Aland"), (8, "Borduria")]
CANDIDATES = [(10, 2.0, 1), (10, 3.0, 2), (20, 4.0, 1), (20, None, 2)]
TARGET_USERS = [10, 20, 30, 40, 50, 50]


def write_tables(folder, log=LOG):
    os.makedirs(folder, exist_ok=True)
    ts = pa.timestamp("us", tz="UTC")
    tables = {
        "watch_log": pa.table({
            "id": pa.array([r[0] for r in log], pa.int64()),
            "datetime": pa.array([_ts(r[1]) if r[1] else None for r in log], ts),
            "user_id": pa.array([r[2] for r in log], pa.int64()),
            "movie_id": pa.array([r[3] for r in log], pa.int64()),
            "duration": pa.array([r[4] for r in log], pa.float64())}),
        "movies": pa.Table.from_pandas(pd.DataFrame(MOVIES, columns=[
            "id", "name", "year", "description", "staff", "date_publication", "genres",
            "countries"]), preserve_index=False),
        "staff": pa.Table.from_pandas(pd.DataFrame(STAFF, columns=["id", "name", "role"]),
                                      preserve_index=False),
        "genres": pa.Table.from_pandas(pd.DataFrame(GENRES, columns=["id", "name"]),
                                       preserve_index=False),
        "countries": pa.Table.from_pandas(pd.DataFrame(COUNTRIES, columns=["id", "name"]),
                                          preserve_index=False),
        "candidates": pa.table({
            "user_id": pa.array([r[0] for r in CANDIDATES], pa.int64()),
            "movie_id": pa.array([r[1] for r in CANDIDATES], pa.float64()),
            "rank_sasrec": pa.array([r[2] for r in CANDIDATES], pa.int32())}),
        "target_users": pa.table({"user_id": pa.array(TARGET_USERS, pa.int64())}),
    }
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder
