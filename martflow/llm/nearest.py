"""Finds the nearest vectors by inner product with multiprobe p-stable hashing.

All vectors are dealt into blocks, and each block is an index of its own: several tables
whose keys are projections on random Gaussian directions, cut into steps. A query visits
its own bucket of each table and then those with a few steps up or down, in the order of
how near the query is to the edges that it crosses. The candidates of all tables are
merged and ranked by their exact inner products. Queries are dealt into blocks as well,
and each pair of blocks is one group of work.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES, DIRECTIONS, PROBES = 8, 6, 48
# Width of a step, in units of the projections' spread.
STEP = 2.0
INDEX_ROWS, QUERY_ROWS = 16384, 4096


def perturbations(directions: int) -> np.ndarray:
    """Steps of up to three directions by one up or down, as rows of -1, 0 and 1."""
    moves = [(d, step) for d in range(directions) for step in (-1, 1)]
    rows = [chosen for size in range(4) for chosen in combinations(moves, size)
            if len({d for d, _ in chosen}) == size]
    steps = np.zeros((len(rows), directions), dtype=np.int64)
    for row, chosen in enumerate(rows):
        for direction, step in chosen:
            steps[row, direction] = step
    return steps


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors of equal length: the nearest of them have the largest inner products."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]) / longest


class Index:
    """Hash tables over one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        self.vectors = vectors
        self.longest = float(np.sqrt((vectors ** 2).sum(axis=1).max()))
        self.steps = perturbations(DIRECTIONS)
        self.tables = []
        for _ in range(TABLES):
            directions = random.standard_normal((vectors.shape[1] + 1, DIRECTIONS)) / STEP
            shift = random.random(DIRECTIONS)
            keys = self.key(np.floor(lifted(vectors, self.longest) @ directions + shift).astype(int))
            order = np.argsort(keys, kind="stable")
            self.tables.append((directions, shift, keys[order], order))

    @staticmethod
    def key(buckets: np.ndarray) -> np.ndarray:
        return ((buckets + 512) * 1024 ** np.arange(DIRECTIONS)).sum(axis=-1)

    def candidates(self, queries: np.ndarray) -> np.ndarray:
        """For each query (row), which vectors lie in a visited bucket."""
        found = np.zeros((len(queries), len(self.vectors)), dtype=bool)
        length = np.sqrt((queries ** 2).sum(axis=1, keepdims=True))
        flat = np.column_stack([queries / length, np.zeros(len(queries))])
        for directions, shift, keys, order in self.tables:
            place = flat @ directions + shift
            bucket = np.floor(place)
            inside = place - bucket
            cost = (inside ** 2) @ (self.steps < 0).T + ((1 - inside) ** 2) @ (self.steps > 0).T
            nearest = self.steps[np.argsort(cost, axis=1)[:, :PROBES]]
            visited = self.key(bucket.astype(int)[:, None] + nearest)
            first, last = (np.searchsorted(keys, visited, side) for side in ("left", "right"))
            for row in range(len(queries)):
                for start, stop in zip(first[row], last[row]):
                    found[row, order[start:stop]] = True
        return found


def usable(vectors: list) -> np.ndarray:
    """Rows that are vectors of finite numbers and not zero."""
    return np.array([v is not None and None not in v and np.isfinite(v).all() and any(v)
                     for v in vectors], dtype=bool)


def nearest_vectors(rows: DataFrame, is_query, count: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` nearest found.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on them. A
    query is compared with all other ids; equal scores rank by id. Vectors that are null,
    zero or hold null or non-finite numbers, and rows without an id, take no part. A
    repeated id with the same vector counts once. In a block with at most ``count``
    candidates every vector is one.
    """
    rows = rows.where("vec_id is not null").select("vec_id", "embedding", is_query.alias("asks"))
    sizes = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    blocks, groups = (max(1, -(-size // most)) for size, most in
                      ((sizes["all"], INDEX_ROWS), (sizes["asking"], QUERY_ROWS)))
    place = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    work = rows.select("vec_id", "embedding", F.lit(False).alias("asks"), place(blocks).alias("block"),
                       every(groups).alias("group")).unionByName(
        rows.where("asks").select("vec_id", "embedding", "asks", every(blocks).alias("block"),
                                  place(groups).alias("group")))

    def search(table: pa.Table) -> pa.Table:
        vectors = table.column("embedding").to_pylist()
        keep = usable(vectors)
        vectors = np.array([v for v, k in zip(vectors, keep) if k], dtype=np.float64)
        ids, asks = (table.column(c).to_numpy()[keep] for c in ("vec_id", "asks"))
        out = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)]
        if asks.any() and not asks.all():
            base, base_ids = vectors[~asks], ids[~asks]
            index = Index(base)
            parts = []
            for low in range(0, int(asks.sum()), 256):
                queries, query_ids = vectors[asks][low:low + 256], ids[asks][low:low + 256]
                found = index.candidates(queries)
                found[found.sum(axis=1) <= count + 1] = True
                for query, query_id, own in zip(queries, query_ids, found):
                    at = np.flatnonzero(own & (base_ids != query_id))
                    score = (base[at] * query).sum(axis=1)
                    best = np.lexsort((base_ids[at], -score))[:count]
                    parts.append((np.full(len(best), query_id), base_ids[at][best], score[best]))
            out = [np.concatenate(column) for column in zip(*parts)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out)))

    found = work.groupBy("block", "group").applyInArrow(
        search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")
