"""Groups of near-duplicate vectors by cosine, found through spherical-cap filters.

A filter is a direction; it takes in the vectors within a cap around it.  Near vectors share a cap far more often
than others.  The directions are product codes: after a random rotation, a vector is cut in halves, and each pair
of a code word for the left half and one for the right half is a direction.  So a vector's filters are listed
from its products with the few code words of either half, without a look at most of the directions.

There are `SPARE` times as many directions per rotation as vectors, and caps of a size at which a vector is in
`CAPS` of them: other vectors then seldom meet, at any number of vectors.  With five rotations, vectors with a
cosine of 0.95 share a cap in 99.5 % of cases.

Vectors that meet are compared in half precision, which joins them to candidate groups.  Each group is then
compared all with all in double precision, so every count of links is complete for its group.  Large caps and
groups are cut into tiles that are compared in separate tasks.

Equal vectors are compared once and count as often as they are stored.  Vectors that are null, empty, zero or
hold null or non-finite components link with nothing, as do vectors of different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import saved
from telemetra.llm.components import components

ROTATIONS = 5
SPARE = 64
CAPS = 12
#: Vectors of a tile; two tiles are compared in one step.
TILE = 2048
#: Rows in a task, about; tiles are never divided.
ROWS = 50_000
#: How far half precision may be off.
MARGIN = 0.005


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows made length 1; their largest component goes to 1 first, so that no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def cap_height(dimensions: int, share: float) -> float:
    """The cosine at which a cap's edge stands off its centre, if the cap is to cover this share of the sphere."""
    x = np.linspace(0, 1, 200_001)
    density = (1 - x * x) ** ((dimensions - 3) / 2)
    beyond = np.cumsum(density[::-1])[::-1] / density.sum() / 2
    return float(x[np.searchsorted(-beyond, -min(share, 0.4))])


@lru_cache(maxsize=8)
def code(dimensions: int, words: int, rotation: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and the code words for the two halves of a rotated vector."""
    draw = np.random.default_rng([dimensions, words, rotation])
    half = dimensions // 2
    turn = np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0]
    return turn, unit(draw.standard_normal((words, half))), unit(draw.standard_normal((words, dimensions - half)))


def caps_of(vectors: np.ndarray, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each rotation and vector (its row) the numbers of the caps it lies in."""
    vectors = np.pad(vectors, ((0, 0), (0, max(0, 4 - vectors.shape[1]))))
    dimensions = vectors.shape[1]
    least = cap_height(dimensions, CAPS / words**2) * np.sqrt(2)
    for rotation in range(ROTATIONS):
        turn, left, right = code(dimensions, words, rotation)
        turned = vectors @ turn
        a, b = turned[:, :left.shape[1]] @ left.T, turned[:, left.shape[1]:] @ right.T
        some_a, some_b = a >= least - b.max(axis=1, keepdims=True), b >= least - a.max(axis=1, keepdims=True)
        for row in range(len(vectors)):
            i, j = np.flatnonzero(some_a[row]), np.flatnonzero(some_b[row])
            x, y = np.nonzero(a[row, i][:, None] + b[row, j] >= least)
            yield row, (rotation * words + i[x]) * words + j[y]


def compare(cells: pd.DataFrame, least: float, dtype: type) -> pd.DataFrame:
    """Links in each cell (its rows with equal `cell`), between its two tiles if it has two.

    Returns for every linked row its `id`, the `links` (the copies of its partners) and `root`, a row that it is
    connected to; the roots connect all that is linked in the cell.
    """
    cells = cells.sort_values(["cell", "tile"], kind="stable")
    ids, copies, tile = (cells[c].to_numpy() for c in ("id", "copies", "tile"))
    cell = cells["cell"].to_numpy()
    edges = np.concatenate([[0], np.flatnonzero(cell[1:] != cell[:-1]) + 1, [len(cells)]])
    found = []
    for start, end in zip(edges[:-1], edges[1:]):
        vectors = [np.frombuffer(v, dtype) for v in cells["v"].iloc[start:end]]
        if len({len(v) for v in vectors}) != 1:
            continue  # hashes of caps for different lengths that happen to be equal
        rows, own = np.stack(vectors).astype(np.float32 if dtype == np.float16 else dtype), tile[start:end]
        cut = int(np.searchsorted(own, own[-1])) if own[0] != own[-1] else 0
        near = rows[:cut or None] @ rows[cut:].T >= least
        if not cut:
            np.fill_diagonal(near, False)
        x, y = np.nonzero(near)
        if not len(x):
            continue
        y = y + cut
        if cut:
            x, y = np.concatenate([x, y]), np.concatenate([y, x])
        n = end - start
        links = np.bincount(x, copies[start:end][y], n).astype(np.int64)
        root = np.arange(n)
        while True:
            lower = root.copy()
            np.minimum.at(lower, x, root[y])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        linked = np.flatnonzero(links)
        found.append(pd.DataFrame({"id": ids[start:end][linked], "links": links[linked], "root": ids[start:end][root[linked]]}))
    return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")


def compared(members: DataFrame, vectors: DataFrame, least: float, dtype: type) -> DataFrame:
    """Compare the members (`id`) of each `key` with each other; see `compare`.  Keys above `TILE` members are tiled."""
    sizes = saved(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    tiles = F.ceil(F.col("n") / TILE)
    rows = members.join(sizes, "key").select("id", "key", tiles.alias("tiles"), F.pmod(F.xxhash64("id"), tiles).alias("tile"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    cell = F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other"))
    slots = max(1, -(-int(sizes.agg(F.sum(F.col("n") * tiles)).first()[0] or 0) // ROWS))
    rows = rows.select("id", "tile", cell.alias("cell")).join(vectors, "id").withColumn("slot", F.pmod("cell", F.lit(slots)))
    return rows.groupBy("slot").applyInPandas(lambda df: compare(df, least, dtype), "id long, links long, root long")


def vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """For each row its `key`, `n_links` (other rows with a cosine of `least` or more), `component_id` (the smallest
    key that links lead to) and `kept`: whether that is its own.  Rows with equal keys are seen as one point of the graph."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    content = F.when(fine, F.struct(F.xxhash64("v"), F.xxhash64(F.lit(1), "v")))
    rows = vectors.select(F.col(key).alias("key"), doubles.alias("v")).withColumn("content", content)
    distinct = saved(rows.where("content is not null").groupBy("content").agg(
        F.min("key").alias("id"), F.count("*").alias("copies"), F.any_value("v").alias("v")))
    words = int(np.ceil(np.sqrt(SPARE * max(1, distinct.count()))))

    def encode(dtype: type, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"id": batch["id"], "copies": batch["copies"],
                                    "v": [unit(np.asarray(v, float)[None])[0].astype(dtype).tobytes() for v in batch["v"]]})

    def filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["v"].map(len)):
                for start in range(0, len(same), 1000):
                    part = same.iloc[start:start + 1000]
                    ids, caps = part["id"].to_numpy(), list(caps_of(unit(np.stack(part["v"])), words))
                    yield pd.DataFrame({"id": np.concatenate([np.full(len(c), ids[row]) for row, c in caps]),
                                        "cap": np.concatenate([c for _, c in caps]), "length": length})

    as_bytes = lambda dtype: distinct.mapInPandas(lambda b: encode(dtype, b), "id long, copies long, v binary")
    caps = saved(distinct.select("id", "v").mapInPandas(filters, "id long, cap long, length int").select(
        "id", F.xxhash64("cap", "length").alias("key")))
    joined = saved(compared(caps, as_bytes(np.float16), least - MARGIN, np.float16).select(F.col("id").alias("a"), F.col("root").alias("b")).distinct())
    groups = components(joined).select("id", F.col("class").alias("key"))
    links = saved(compared(groups, as_bytes(np.float64), least, np.float64))
    found = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = distinct.select("content", "id", "copies").join(found, "id", "left").join(classes, "id", "left").select(
        "content", F.coalesce("links", F.lit(0)).alias("links"), "copies", F.coalesce("class", "id").alias("class"))
    out = rows.select("key", "content").join(known, "content", "left")
    return out.select(F.col("key").alias(key), F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                      F.coalesce("class", "key").alias("component_id")).withColumn("kept", F.col("component_id").eqNullSafe(F.col(key)))
