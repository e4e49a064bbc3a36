"""User and movie factors learned from order instead of from ratings.

A step takes a movie that a user watched and looks for an unwatched one that scores too
close to it or above it, in a few random tries.  If it finds one, it moves the two apart;
the fewer tries that took, the lower the watched movie must stand and the larger the step.

Users are dealt into blocks of bounded size and movies into parts of bounded size.  In a
round every block of users trains against one part of the movies, all blocks at once, and
the copies of a movie's factors are then averaged by the number of steps behind each.  A
catalog of one part sees all its movies in every round; more parts take turns.  Rounds are
written as tables, so a lost executor repeats no more than its own blocks.

Every block gets a copy of the movies it meets, so blocks first grow in number and then in
size: copies multiply with the log only once blocks are full.

The same log gives the same factors: rows are sorted inside a task, and every block draws
from a seed of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ordering import seeded_hash
from reelrank.sources.sinks import store_table

#: Pairs in a block while there are fewer than ``MANY_BLOCKS``, and in a full block.
PAIRS_PER_BLOCK, MOST_PAIRS_PER_BLOCK = 200_000, 2_000_000
MANY_BLOCKS = 32
MOVIES_PER_PART = 250_000
BATCH = 512
TRIES = 5
FACTORS = "kind string, id long, bias double, energy double, factors array<float>, steps long"


class FactorBlock:
    """Factors of one kind in a task, with the squared gradients that scale their steps."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["id"].to_numpy()
        self.factors = np.stack(rows["factors"].to_numpy()).astype(np.float64)
        self.bias, self.energy = rows["bias"].to_numpy().copy(), rows["energy"].to_numpy().copy()
        self.steps = np.zeros(len(rows), dtype=np.int64)

    def move(self, at: np.ndarray, change: np.ndarray, bias: np.ndarray | float, rate: float) -> None:
        """Add the changes of a batch, each row scaled by what it has moved so far."""
        np.add.at(self.energy, at, (change ** 2).mean(1))
        step = rate / np.sqrt(self.energy[at])
        np.add.at(self.factors, at, change * step[:, None])
        np.add.at(self.bias, at, bias * step)
        np.add.at(self.steps, at, 1)

    def frame(self, kind: str) -> pd.DataFrame:
        return pd.DataFrame({"kind": kind, "id": self.ids, "bias": self.bias, "energy": self.energy,
                             "factors": list(self.factors.astype(np.float32)), "steps": self.steps})


def train_block(users: FactorBlock, movies: FactorBlock, pairs: pd.DataFrame, epochs: int,
                rate: float, draw: np.random.Generator) -> None:
    """Move the factors of a block so that watched movies rise above unwatched ones."""
    user, movie = (np.searchsorted(side.ids, pairs[c].to_numpy())
                   for side, c in ((users, "user_id"), (movies, "movie_id")))
    n = len(movies.ids)
    seen = np.append(np.sort(user * n + movie), -1)
    liked = np.flatnonzero(pairs["liked"].to_numpy())
    for _ in range(epochs):
        order = draw.permutation(liked)
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            u, i = user[batch], movie[batch]
            j = draw.integers(0, n, (len(batch), TRIES))
            own, key = users.factors[u], u[:, None] * n + j
            score = (own * movies.factors[i]).sum(1) + movies.bias[i]
            other = np.einsum("bd,bkd->bk", own, movies.factors[j]) + movies.bias[j]
            wrong = (other > score[:, None] - 1) & (seen[np.searchsorted(seen[:-1], key)] != key)
            tries = wrong.argmax(1)
            hit = np.flatnonzero(wrong.any(1))
            u, i, j, own = u[hit], i[hit], j[hit, tries[hit]], own[hit]
            weight = np.log1p((n - 1) // (tries[hit] + 1))
            up = own * weight[:, None]
            users.move(u, (movies.factors[i] - movies.factors[j]) * weight[:, None], 0.0, rate)
            movies.move(i, up, weight, rate)
            movies.move(j, -up, -weight, rate)


def _start(pairs: DataFrame, rank: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """First factors: small random numbers, and a bias that follows a movie's viewers."""
    liked = pairs.where("liked")
    random = F.transform(F.sequence(F.lit(1), F.lit(rank)), lambda k: (
        (F.pmod(F.xxhash64(F.lit(seed), "id", k), F.lit(20001)) / 10000.0 - 1) / rank).cast("float"))
    out = []
    for kind, column in (("user", "user_id"), ("movie", "movie_id")):
        viewers = liked.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        bias = F.log("n") / 2 if kind == "movie" else F.lit(0.0)
        out.append(viewers.select(F.lit(kind).alias("kind"), "id", bias.alias("bias"),
                                  F.lit(1.0).alias("energy"), random.alias("factors"),
                                  F.lit(0).cast("long").alias("steps")))
    return out[0], out[1]


def block_count(pairs: int) -> int:
    """Blocks for so many pairs; it does not follow the cluster, since it shapes the factors."""
    return max(min(-(-pairs // PAIRS_PER_BLOCK), MANY_BLOCKS), -(-pairs // MOST_PAIRS_PER_BLOCK), 1)


def _averaged(copies: DataFrame, rank: int) -> DataFrame:
    """One row per movie from its copies, weighted by the steps behind each."""
    weight = F.greatest("steps", F.lit(1)).cast("double")
    place = Window.partitionBy("id").orderBy("block")
    # Fixed-point sums do not depend on the order in which copies arrive.
    def mean(c, kind="decimal(38, 0)"):
        return (F.sum(F.round(c * weight * 2.0 ** 20).cast(kind)) / 2.0 ** 20 / F.sum(weight)).cast("double")

    return copies.groupBy("id").agg(
        F.lit("movie").alias("kind"), mean(F.col("bias")).alias("bias"), mean(F.col("energy")).alias("energy"),
        F.array(*[mean(F.col("factors")[k], "long").cast("float") for k in range(rank)]).alias("factors"),
        F.sum("steps").alias("steps")).select("kind", "id", "bias", "energy", "factors", "steps")


def fit_ranking_factors(matrix: DataFrame, rank: int = 64, rounds: int = 4, epochs: int = 5,
                        rate: float = 0.05, seed: int = 42) -> DataFrame:
    """Factors (kind, id, bias, factors) of users and movies with a watched pair.

    ``matrix`` has the distinct (user_id, movie_id) pairs of the log and their weight; a
    positive weight is a watched pair, any row keeps a movie from being taken as unwatched.
    """
    pairs = store_table(matrix.select("user_id", "movie_id", (F.col("weight") > 0).alias("liked")),
                        "ranking_pairs")
    users, movies = (store_table(t, "ranking_factors") for t in _start(pairs, rank, seed))
    blocks, parts = block_count(pairs.count()), -(-movies.count() // MOVIES_PER_PART) or 1
    block = F.pmod(seeded_hash(1, "user_id"), F.lit(blocks)).alias("block")
    part = F.pmod(seeded_hash(2, "movie_id"), F.lit(parts)).alias("part")
    pairs = store_table(pairs.join(movies.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
                        .select("*", block, part), "ranking_blocks")

    for turn in range(rounds * parts):
        def train(watched: pd.DataFrame, factors: pd.DataFrame) -> pd.DataFrame:
            factors = factors.sort_values(["kind", "id"])
            sides = {k: FactorBlock(f) for k, f in factors.groupby("kind")}
            if len(sides) == 2 and len(watched):
                draw = np.random.default_rng([seed, turn, int(factors["block"].iloc[0])])
                train_block(sides["user"], sides["movie"], watched.sort_values(["user_id", "movie_id"]),
                            epochs, rate, draw)
            return pd.concat([side.frame(k) for k, side in sides.items()]).assign(
                block=factors["block"].iloc[0])

        # Block b meets part (b + turn) mod parts.
        meets = F.pmod(F.col("block") + turn, F.lit(parts)) == F.col("part")
        user_rows = users.select("*", F.pmod(seeded_hash(1, "id"), F.lit(blocks)).alias("block"))
        movie_rows = movies.select("*", F.pmod(seeded_hash(2, "id"), F.lit(parts)).alias("part"),
                                   F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
                                   .alias("block")).where(meets).drop("part")
        trained = store_table(
            pairs.where(meets).groupBy("block").cogroup(
                user_rows.unionByName(movie_rows).groupBy("block")).applyInPandas(
                train, FACTORS + ", block long"), "ranking_round")
        users = trained.where("kind = 'user'").drop("block")
        moved = _averaged(trained.where("kind = 'movie'"), rank)
        resting = movies.join(moved, "id", "left_anti").select(*moved.columns)
        movies = store_table(moved.unionByName(resting) if parts > 1 else moved, "ranking_factors")
    return users.unionByName(movies).select(
        "kind", "id", F.when(F.col("kind") == "movie", F.col("bias")).otherwise(0.0).alias("bias"), "factors")
