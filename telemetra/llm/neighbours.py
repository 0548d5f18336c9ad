"""Approximate nearest neighbours by cosine, through projections to few dimensions and a kd-tree.

For vectors of length 1 the largest cosine is the smallest distance.  Every vector is projected on a few
random normal directions (normal numbers are 2-stable: a projected distance is the true one times an
independent chi variable).  A kd-tree over the projections is searched from the nearest cell outwards, and
the vectors of each cell are verified with their true cosine.  The search stops by a chi-square test: once
the next cell lies so far off that a vector closer than the k-th best would have been seen before with
probability `SURE`.

The vectors are dealt over blocks of bounded size, each with its own tree, and the queries are sent to the
blocks in bounded groups.  Each query keeps its best k of every block, then of all blocks.

Vectors that are null, zero, or hold null or non-finite components take no part, and only vectors of the same
length are compared.  Equal vectors are indexed once, with their k + 1 smallest ids, as no more of them can be in
an answer.  Ties go to the smaller id.  A query stored several times is answered once; if rows with its id hold
different vectors, the first of these in order asks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.common import saved
from telemetra.llm.vector_groups import unit

DIMENSIONS = 8
SURE = 0.95
LEAF = 512
#: Distinct vectors in a block, and queries sent to a block at once.
BLOCK = 50_000
ASKED = 10_000
#: Cosines that differ by less may be equal.
ROUNDING = 1e-12
#: Pairs whose vectors are multiplied at once.
ROWS = 100_000


def chi_square_quantile(p: float, dimensions: int) -> float:
    """Where a chi-square distribution with an even number of dimensions reaches `p`."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        reached = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if reached < p else (low, x)
    return high


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """The cells of a kd-tree: rows are halved at the median of their widest dimension until few are left."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
        open_ += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def search(data: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `k` rows of `data` with the largest cosines for each query, and those equal to the last of them.

    Returns places of queries, places of rows, and cosines.  Every query goes through the cells in the order of
    their distance from it; queries that are at the same cell are compared with it together.
    """
    directions = np.random.default_rng(0).standard_normal((data.shape[1], DIMENSIONS))
    data, queries = unit(data), unit(queries)
    points, asked = data @ directions, queries @ directions
    cells = leaves(points)
    away = np.stack([(np.maximum(np.maximum(points[c].min(0) - asked, asked - points[c].max(0)), 0) ** 2).sum(1) for c in cells], axis=1)
    order, limit = np.argsort(away, axis=1), chi_square_quantile(SURE, DIMENSIONS)
    best, found = np.full((len(queries), k), -2.0), []
    for step in range(len(cells)):
        cell = order[:, step]
        # The squared distance of the k-th best decides how far cells may lie off.
        seeking = (away[np.arange(len(queries)), cell] <= limit * (2 - 2 * best.min(1))) | (best.min(1) == -2)
        if not seeking.any():
            break
        for c in np.unique(cell[seeking]):
            who = np.flatnonzero(seeking & (cell == c))
            scores = queries[who] @ data[cells[c]].T
            best[who] = np.partition(np.concatenate([best[who], scores], axis=1), -k, axis=1)[:, -k:]
            query, row = np.nonzero(scores >= best[who].min(1)[:, None] - ROUNDING)
            found.append((who[query], cells[c][row]))
    query, row = (np.concatenate(x) for x in zip(*found))
    scores = np.concatenate([(queries[query[i:i + ROWS]] * data[row[i:i + ROWS]]).sum(1) for i in range(0, len(query), ROWS)])
    kept = scores >= best.min(1)[query] - ROUNDING
    return query[kept], row[kept], scores[kept]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `k` nearest of `vectors` for each row of `queries`, itself excepted: `query_id`, `rank`, `vec_id`, `score`."""
    def usable(df: DataFrame) -> DataFrame:
        v = F.transform(vector, lambda x: x.cast("double"))
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("v", lambda x: x != 0)
        return df.select(F.col(key).alias("id"), v.alias("v")).where(fine)

    same = Window.partitionBy("v").orderBy("id")
    few = usable(vectors).withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    data = saved(few.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    asked = saved(usable(queries).groupBy("id").agg(F.min("v").alias("v")))
    blocks, parts = (max(1, -(-df.count() // most)) for df, most in ((data, BLOCK), (asked, ASKED)))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = data.select("ids", "v", F.pmod(F.xxhash64("v"), F.lit(blocks)).cast("int").alias("block"), numbers(parts).alias("part"))
    right = asked.select("id", "v", numbers(blocks).alias("block"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))

    def best(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        answers = [pd.DataFrame({"query_id": [], "ids": [], "score": []})]
        for length, asking in queries.groupby(queries["v"].map(len)):
            same = block[block["v"].map(len) == length]
            if len(same):
                # k + 1, as one answer may be the query itself.
                query, row, scores = search(np.stack(same["v"]), np.stack(asking["v"]), k + 1)
                answers.append(pd.DataFrame({"query_id": asking["id"].to_numpy()[query], "ids": same["ids"].to_numpy()[row], "score": scores}))
        return pd.concat(answers[1:] or answers)

    pairs = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
        best, "query_id long, ids array<long>, score double")
    pairs = pairs.select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id != vec_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
