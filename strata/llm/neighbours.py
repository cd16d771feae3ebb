"""Approximate nearest neighbours by inner product, with multi-probe p-stable hashing.

Each hash table cuts the space into cells along a few random directions. A query visits cells
in order of their estimated chance of holding a neighbour, which falls with the squared
distance from the query's projection to the cell. Vectors found in any table are ranked
by their exact inner products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.tables import table
from strata.llm.staging import sampled, staged

CELLS = 8  # along each direction; the outermost are open-ended
TIE = 1e-9  # inner products this close are compared again, term by term


class CellTables:
    """Random directions, cell borders, and how far from a query its neighbours' cells lie.

    Inner-product search becomes distance search once every vector gets one more coordinate
    that makes all of them equally long. ``reach`` is set so that cells within it hold the
    share ``recall`` of the exact neighbours of sampled queries among the sample.
    """

    def __init__(
        self, sample: np.ndarray, longest: float, nearest: int, tables: int = 2, directions: int = 4, recall: float = 0.98
    ) -> None:
        rng = np.random.default_rng(7)
        self.longest, self.tables = longest, tables
        self.axes = rng.normal(size=(sample.shape[1] + 1, tables, directions))
        self.axes /= np.linalg.norm(self.axes, axis=0)
        shadow = self._project(self._level(sample))
        self.width = 2 * shadow.std(axis=0) + 1e-12
        self.low = shadow.mean(axis=0) - self.width * (CELLS / 2 - rng.random(self.width.shape))
        queries = sample[:: max(1, len(sample) // 200)][:400]
        products = queries @ sample.T
        own = np.arange(len(queries)) * max(1, len(sample) // 200)
        products[np.arange(len(queries)), own] = -np.inf
        best = np.argsort(-products, axis=1)[:, : min(nearest, len(sample) - 1)]
        cells = self.cells(sample)
        gaps = [self.gaps(q[None], cells[near])[0].min(axis=1) for q, near in zip(queries, best) if len(near)]
        self.reach = float(np.quantile(np.concatenate(gaps), recall)) if gaps else np.inf

    def _level(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack((vectors, rest))

    def _project(self, leveled: np.ndarray) -> np.ndarray:
        return np.tensordot(leveled, self.axes, 1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's cell in each table: vectors x tables x directions."""
        at = np.floor((self._project(self._level(vectors)) - self.low) / self.width)
        return np.clip(at, 0, CELLS - 1).astype(np.int64)

    def gaps(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Squared distance from each query's projection to each cell: queries x cells x tables."""
        scaled = queries * (self.longest / np.linalg.norm(queries, axis=1, keepdims=True))
        at = self._project(np.column_stack((scaled, np.zeros(len(scaled)))))[:, None]
        low = np.where(cells == 0, -np.inf, self.low + cells * self.width)
        high = np.where(cells == CELLS - 1, np.inf, self.low + (cells + 1) * self.width)
        return (np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(axis=-1)


def _numbered(cells: np.ndarray) -> np.ndarray:
    return (cells * CELLS ** np.arange(cells.shape[-1])).sum(axis=-1)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id, vector`` of the vectors that can be compared: no nulls, all finite, not all zero."""
    v = F.col(embedding).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)).select(
        F.col(vec_id).cast("long").alias("vec_id"), v.alias("vector")
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    nearest: int = 20,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    sample_rows: int = 20_000,
    piece_rows: int = 1_000,
    query_rows: int = 5_000,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``nearest`` best candidates found.

    Candidates are all vectors but the one with the query's own id; equal scores go to the
    smaller id. Vectors that are null, zero, or hold a null or non-finite component take no
    part; nor do those whose length differs from most others'. The tables' borders and reach
    are fitted on about ``sample_rows`` vectors; every vector is indexed. Full cells are
    split into pieces of about ``piece_rows`` vectors, and the queries into blocks of about
    ``query_rows``; a piece meets one block at a time, so no group grows with the input.
    """
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    known = usable(vectors, vec_id, embedding)
    sizes = known.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("squared")
    )
    usual = sizes.orderBy(F.desc("n"), "size").first()
    if usual is None:
        return spark.createDataFrame([], result)
    known = known.where(F.size("vector") == usual["size"])
    asked = usable(queries, vec_id, embedding).where(F.size("vector") == usual["size"])
    blocks = max(1, -(-asked.count() // query_rows))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)))
    sample = sampled(known, F.col("vec_id"), sample_rows, usual["n"]).orderBy("vec_id").toPandas()
    if len(sample) < 2:
        sample = known.limit(2).toPandas()
    index = CellTables(_matrix(sample["vector"]), usual["squared"] ** 0.5, nearest)
    shared = spark.sparkContext.broadcast(index)

    def file(batches):
        for batch in batches:
            cells = _numbered(shared.value.cells(_matrix(batch["vector"])))
            for number in range(cells.shape[1]):
                yield batch.assign(part=number, cell=cells[:, number])

    filed = staged(known.mapInPandas(file, "vec_id long, vector array<double>, part int, cell long"), "vectors-filed")
    # At most CELLS ** directions cells a table, whatever the number of vectors.
    cells = filed.groupBy("part", "cell").agg(F.count("*").alias("n")).withColumn("pieces", F.ceil(F.col("n") / piece_rows)).toPandas()
    places = (cells["cell"].to_numpy()[:, None] // CELLS ** np.arange(index.axes.shape[2])) % CELLS
    pieces = dict(zip(zip(cells["part"], cells["cell"]), cells["pieces"].astype(int)))

    def split(batches):
        for batch in batches:
            many = [pieces[key] for key in zip(batch["part"], batch["cell"])]
            batch = batch.assign(piece=batch["vec_id"].fillna(0).astype("int64") // 20 % many)
            for block in range(blocks):
                yield batch.assign(block=block)

    def visit(batches):
        parts, counts = cells["part"].to_numpy(), cells["n"].to_numpy()
        for batch in batches:
            for start in range(0, len(batch), 100):
                some = batch[start : start + 100]
                own = np.repeat(places[:, None], shared.value.tables, axis=1)
                gaps = shared.value.gaps(_matrix(some["vector"]), own)[:, np.arange(len(parts)), parts]
                near = gaps <= shared.value.reach
                for number in range(shared.value.tables):
                    # A query far from most vectors goes on to the next cells until they hold enough.
                    own = np.flatnonzero(parts == number)
                    few = np.flatnonzero(near[:, own] @ counts[own] <= nearest)
                    order = own[np.argsort(gaps[np.ix_(few, own)], axis=1, kind="stable")]
                    before = np.cumsum(counts[order], axis=1) - counts[order]
                    row, column = np.nonzero(before <= nearest)
                    near[few[row], order[row, column]] = True
                who, where = np.nonzero(near)
                times = cells["pieces"].to_numpy(np.int64)[where]
                who, where = np.repeat(who, times), np.repeat(where, times)
                piece = np.arange(len(who)) - np.repeat(np.cumsum(times) - times, times)
                seen = some.iloc[who].assign(part=parts[where], cell=cells["cell"].to_numpy()[where], piece=piece)
                yield seen

    def rank(query: pd.Series, ids: np.ndarray, matrix: np.ndarray, products: np.ndarray) -> tuple[list, list]:
        products = np.where(ids == query["vec_id"], -np.inf, products)
        many = min(nearest, len(ids))
        near = np.flatnonzero((products >= np.partition(products, -many)[-many] - TIE) & (products > -np.inf))
        exact = (matrix[near] * np.asarray(query["vector"])).sum(axis=1)
        best = np.lexsort((ids[near], -exact))[:nearest]
        return ids[near][best].tolist(), exact[best].tolist()

    def search(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(members) and len(asking):
            ids, matrix = members["vec_id"].to_numpy(), _matrix(members["vector"])
            products = _matrix(asking["vector"]) @ matrix.T
            rows = [(q["vec_id"], *rank(q, ids, matrix, p)) for (_, q), p in zip(asking.iterrows(), products)]
        return pd.DataFrame(rows, columns=["query_id", "ids", "scores"])

    def merge(found: pd.DataFrame) -> pd.DataFrame:
        ids, scores = np.concatenate(found["ids"].tolist()).astype("int64"), np.concatenate(found["scores"].tolist())
        ids, first = np.unique(ids, return_index=True)
        best = np.lexsort((ids, -scores[first]))[:nearest]
        made = {"query_id": found["query_id"].iloc[0], "rank": np.arange(1, len(best) + 1), "vec_id": ids[best], "score": scores[first][best]}
        return pd.DataFrame(made)

    keyed = "vec_id long, vector array<double>, part int, cell long, piece long, block long"
    keys = ["part", "cell", "piece", "block"]
    members, asking = filed.mapInPandas(split, keyed), asked.mapInPandas(visit, keyed)
    found = members.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(search, "query_id long, ids array<long>, scores array<double>")
    return found.groupBy("query_id").applyInPandas(merge, result)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
