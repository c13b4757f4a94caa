"""Embedding near-duplicates by an exact range join in metric space.

Vectors of length one whose cosine reaches a bound lie within a fixed distance
of each other. Pivots cut the space into cells, each vector's home being its
nearest pivot's. By the triangle inequality a partner within that distance can
lie in another cell only if the plane between the two pivots is as near; only
then is the vector also sent there, as a guest. Cells are joined on their own,
large ones tile by tile, so no task holds more than two blocks of vectors.

Equal vectors are joined once and counted as often as they occur. A tile
returns counts and one component label per vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.llm.arrow_text import mix
from pointmend.operators.graph import connected_components
from pointmend.session import materialize

BLOCK = 4096
MOST_PIVOTS = 1024
SLACK = 1e-9  # for rounding in the replication bound; the cosines themselves are held against the bound as they are


def _homes(units: np.ndarray, pivots: np.ndarray, gaps: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's cell, and which earlier cells it visits (vectors, pivots).

    A pair in two cells meets in the earlier one, so guests only go there.
    """
    near = units @ pivots.T
    home = near.argmax(axis=1)
    to_plane = (near[np.arange(len(units)), home][:, None] - near) / gaps[home]
    return home, (to_plane <= radius + SLACK) & (np.arange(len(pivots)) < home[:, None])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _labels(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id in each vector's component, from a matrix of links between some rows and columns of ``ids``.

    Each round joins every component to one that it touches, so few rounds pass.
    """
    parent = np.arange(len(ids))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    label = parent.copy()
    while True:
        apart = linked & (label[rows][:, None] != label[columns])
        by_row, by_column = np.flatnonzero(apart.any(axis=1)), np.flatnonzero(apart.any(axis=0))
        if not len(by_row):
            return ids[label]
        pairs = [(rows[by_row], columns[apart[by_row].argmax(axis=1)]), (rows[apart[:, by_column].argmax(axis=0)], columns[by_column])]
        for a, b in np.concatenate([np.stack(p, axis=1) for p in pairs]).tolist():
            a, b = root(a), root(b)
            if ids[a] < ids[b]:
                parent[b] = a
            elif a != b:
                parent[a] = b
        label = np.array([root(i) for i in range(len(ids))])


def _join_tile(bound: float):
    def join(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        ids, copies, column = (tile[c].to_numpy() for c in ("id", "copies", "is_column"))
        units = _matrix(tile["unit"])
        within = not column.any()
        rows = np.flatnonzero(~column)
        columns = rows if within else np.flatnonzero(column)
        linked = np.empty((len(rows), len(columns)), bool)
        links = np.zeros(len(ids), np.int64)
        for start in range(0, len(rows), 256):
            part = linked[start : start + 256]
            np.greater_equal(units[rows[start : start + 256]] @ units[columns].T, bound, out=part)
            if within:
                part[np.arange(len(part)), start + np.arange(len(part))] = False
            if part.any():
                links[rows[start : start + 256]] += part @ copies[columns]
                if not within:
                    links[columns] += copies[rows[start : start + 256]] @ part
        keep = links > 0
        root = _labels(linked, rows, columns, ids)
        return pa.table({"id": ids[keep], "links": links[keep], "root": root[keep]})

    return join


def similar_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95, block: int = BLOCK
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    ``n_links`` counts the other vectors whose cosine reaches ``cosine``,
    ``component_id`` is the smallest id reachable through links, and ``kept``
    marks one vector per component. Vectors that are null, empty or zero, or
    hold null or non-finite numbers, link with nothing, nor do vectors of
    different lengths with each other. A row without an id takes no part.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    known = materialize(sound.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    parts = [
        _links(known.filter(F.size("vector") == r.length), r.rows, r.length, cosine, block)
        for r in known.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows")).collect()
    ]
    found = materialize(parts[0] if len(parts) == 1 else _union(known, parts), "vector-links")
    edges = found.filter("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")).distinct()
    labels = connected_components(found.select("id"), edges)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_vector = (
        known.join(counts, "id", "left")
        .join(labels, "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("label", "id").alias("component_id"),
        )
    )
    plain = sound.join(by_vector, "vector").select("vec_id", "n_links", "component_id")
    rest = rows.filter(~F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    every = plain.unionByName(rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return every.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _union(known: DataFrame, parts: list[DataFrame]) -> DataFrame:
    found = known.sparkSession.createDataFrame([], "id long, links long, root long")
    for part in parts:
        found = found.unionByName(part)
    return found


def _links(known: DataFrame, count: int, length: int, cosine: float, block: int) -> DataFrame:
    """(id, links, root) of linked vectors of one length, once for each tile in which they link."""
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(min(MOST_PIVOTS, -(-count // block))).select("vector").collect()
    pivots = np.array([r.vector for r in chosen]).reshape(-1, length)
    pivots /= np.abs(pivots).max(axis=1, keepdims=True)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    gaps = np.linalg.norm(pivots[:, None] - pivots, axis=2)
    gaps[gaps < 1e-6] = np.inf  # equal directions: always near enough
    radius = float(np.sqrt(2 - 2 * cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
                units = flat / np.abs(flat).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                home, visits = _homes(units, pivots, gaps, radius)
                columns = [
                    batch.column("id"),
                    batch.column("copies"),
                    pa.array([u.tobytes() for u in units], pa.binary()),
                    pa.array(home.astype(np.int32)),
                    pa.array([np.flatnonzero(v).astype(np.int32) for v in visits], pa.list_(pa.int32())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "copies", "unit", "home", "visits"])

    placed = materialize(known.mapInArrow(place, "id long, copies long, unit binary, home int, visits array<int>"), "placed-vectors")
    # At most one row per pivot on the driver.
    own = {r.home: -(-r.n // block) for r in placed.groupBy("home").agg(F.count("*").alias("n")).collect()}
    guests = placed.select(F.explode("visits").alias("cell")).groupBy("cell").agg(F.count("*").alias("n"))
    visited = {r.cell: -(-r.n // block) for r in guests.collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                spread = mix(batch.column("id").to_numpy().astype(np.int64).view(np.uint64), 9) >> np.uint64(8)
                at, tiles, is_column = [], [], []
                for i, (home, visits) in enumerate(zip(batch.column("home").to_pylist(), batch.column("visits").to_pylist())):
                    mine, blocks = int(spread[i]) % own[home], own[home]
                    for other in range(blocks):
                        tiles.append((home << 40) + (min(mine, other) << 20) + max(mine, other))
                        is_column.append(mine > other)
                    for other in range(visited.get(home, 0)):
                        tiles.append((home << 40) + (mine << 20) + blocks + other)
                        is_column.append(False)
                    for cell in visits:
                        if cell in own:
                            guest = own[cell] + int(spread[i]) % visited[cell]
                            tiles.extend((cell << 40) + (k << 20) + guest for k in range(own[cell]))
                            is_column.extend([True] * own[cell])
                    at.extend([i] * (len(tiles) - len(at)))
                taken = batch.select(["id", "copies", "unit"]).take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tiles, pa.int64()), pa.array(is_column, pa.bool_()), *taken.columns],
                    names=["tile", "is_column", "id", "copies", "unit"],
                )

    dealt = placed.mapInArrow(deal, "tile long, is_column boolean, id long, copies long, unit binary")
    return dealt.groupBy("tile").applyInArrow(_join_tile(cosine), "id long, links long, root long")
