"""Near-duplicate vectors through an inverted multi-index.

Each half of the vectors has its own codebook, and a pair of codewords is a cell
of the product grid (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).
A vector lives in the cell of its nearest codewords and visits further cells in
the order of their distance.

How far must it go?  Vectors of unit length with a cosine of at least c are at
most r = sqrt(2 - 2c) apart.  A vector y whose nearest codeword is b lies beyond
the plane halfway between b and x's own codeword a, so x is at least
(|x-b|^2 - |x-a|^2) / (2 |a-b|) away from it.  Cells whose bound, taken over both
halves, exceeds r hold no linked vector.  In d dimensions a difference of length
r has a share of only about r / sqrt(d) along any one line, so the cells up to
``SHARES`` times that already reach all but a few in a thousand linked vectors.
Every candidate is verified by its cosine in double precision.

A linked pair may meet in one cell only, because one vector visits the other's cell
but not the other way round.  So each vector takes the list of its visited cells to
its own cell: there, a visitor whose own cell is not on the list counts for both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showmetrics.llm.simhash import roots
from showmetrics.operators.components import connected_components
from showmetrics.sources.shared import written

SAMPLE = 20_000  # vectors that shape the codebooks
CODEWORDS = 512  # per half, at most
CELL = 256  # vectors that a cell should hold
BLOCK = 2048  # vectors compared at once
SHARES = 3
SLACK = 1e-6  # keeps rounding from cutting a pair off


def unit_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` in double precision; the vector is null in rows that can't link."""
    values = F.transform(vector_col, lambda x: x.cast("double"))
    usable = (
        F.col(id_col).isNotNull()
        & F.col(label_col).isNotNull()
        & (F.size(vector_col) > 0)
        & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists(values, lambda x: x != 0)
    )
    return table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.when(usable, values).alias("vector"))


def normalised(column: pa.Array | pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy())
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares of extreme values stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """K-means codewords of a sample, from evenly spaced starting points."""
    words = np.unique(points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = squares(points, words).argmin(1)
        count = np.bincount(nearest, minlength=len(words))
        total = np.zeros_like(words)
        np.add.at(total, nearest, points)
        words = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], words)
    return np.unique(words, axis=0)


def squares(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances between points and codewords."""
    found = (points**2).sum(1)[:, None] - 2 * points @ words.T + (words**2).sum(1)
    return np.maximum(found, 0)


def bounds(points: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's own codeword, and the least squared distance to vectors of every codeword."""
    distance = squares(points, words)
    own = distance.argmin(1)
    apart = np.sqrt(squares(words, words))[own]
    least = (distance - distance.min(1, keepdims=True)) / np.maximum(2 * apart, 1e-12)
    return own, np.where(np.arange(len(words)) == own[:, None], 0, np.maximum(least, 0) ** 2)


def cells_to_visit(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Multi-sequence traversal: cells in the order of their bound, until it exceeds ``reach``.

    ``first`` and ``second`` are one vector's squared bounds in both halves.
    """
    import heapq

    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    queue, seen = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}
    while queue:
        bound, i, j = heapq.heappop(queue)
        if bound > reach:
            return
        yield int(rows[i]), int(columns[j])
        for step in ((i + 1, j), (i, j + 1)):
            if step not in seen and step[0] < len(rows) and step[1] < len(columns):
                seen.add(step)
                heapq.heappush(queue, (first[rows[step[0]]] + second[columns[step[1]]], *step))


def vector_links(table: DataFrame, least: float) -> DataFrame:
    """Links of distinct unit vectors (``id``, ``label``, ``vector``, ``copies``).

    Rows of ``id``, ``near`` (an id linked to it directly or through others of its
    cell) and ``linked`` (linked rows that this cell counts for it).
    """
    spark = table.sparkSession
    shape = table.select(
        F.count("*"), F.count_distinct("label"), F.min(F.size("vector")), F.max(F.size("vector"))
    ).first()
    if shape[2] != shape[3]:
        raise ValueError("vectors must have the same length")
    reach = (2 - 2 * least) * min(1, SHARES**2 / (shape[2] or 1)) + SLACK
    sample = table.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    points = normalised(sample) if len(sample) else np.zeros((1, 2))
    half = (points.shape[1] + 1) // 2
    size = min(CODEWORDS, round((shape[0] / max(1, shape[1]) / CELL) ** 0.5) + 1)
    books = spark.sparkContext.broadcast([codebook(points[:, :half], size), codebook(points[:, half:], size)])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                vectors = normalised(batch.column("vector"))
                (a, first), (b, second) = (bounds(v, w) for v, w in zip((vectors[:, :half], vectors[:, half:]), books.value))
                own = a * CODEWORDS + b
                visited = [[i * CODEWORDS + j for i, j in cells_to_visit(*x, reach)] for x in zip(first, second)]
                row = np.repeat(np.arange(len(vectors)), [len(x) for x in visited])
                cell, home = np.concatenate(visited), own[row]
                lists = [visited[r] if c == h else None for r, c, h in zip(row, cell, home)]
                some = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(cell, pa.int32()), pa.array(home, pa.int32()), pa.array(lists, pa.list_(pa.int32()))],
                    [*some.schema.names, "cell", "home", "visited"],
                )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("id", ignore_index=True)
        vectors, copies, ids = normalised(cell["vector"]), cell["copies"].to_numpy(), cell["id"].to_numpy()
        home = cell["home"].to_numpy(np.int64)
        own = np.flatnonzero(home == cell["cell"])
        linked = np.zeros(len(cell), np.int64)
        links = [np.empty((2, 0), np.int64)]
        for at in range(0, len(own), BLOCK):
            some = own[at : at + BLOCK]
            visits = cell["visited"].iloc[some]
            visits = np.repeat(np.arange(len(some)), visits.str.len()) * CODEWORDS**2 + np.concatenate(visits.to_numpy())
            for start in range(0, len(cell), BLOCK):
                near = vectors[start : start + BLOCK] @ vectors[some].T >= least
                near &= ids[start : start + BLOCK, None] != ids[some]
                linked[start : start + BLOCK] += near @ copies[some]
                i, j = np.nonzero(near)
                unseen = ~np.isin(j * CODEWORDS**2 + home[start + i], visits)
                np.add.at(linked, some[j[unseen]], copies[start + i[unseen]])
                if len(i):
                    group = roots(len(near) + len(some), i, len(near) + j)
                    nodes = np.concatenate([np.arange(start, start + len(near)), some])
                    links.append(np.stack([nodes, nodes[group]]))
        group = roots(len(cell), *np.concatenate(links, axis=1))
        found = pd.DataFrame({"id": ids, "near": ids[group], "linked": linked})
        return found[(found["id"] != found["near"]) | (found["linked"] > 0)]

    kinds = {field.name: field.dataType.simpleString() for field in table.schema}
    names = ["id", "label", "vector", "copies"]
    return (
        table.select(names)
        .mapInArrow(spread, ", ".join(f"{n} {kinds[n]}" for n in names) + ", cell int, home int, visited array<int>")
        .groupBy("label", "cell")
        .applyInPandas(compare, "id long, near long, linked long")
    )


def near_vectors(
    table: DataFrame,
    least: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Returns one row per input row: ``id``, ``n_links`` (other rows linked directly)
    and ``component_id``, the smallest id reachable.  Rows with a null id or label,
    and vectors that are null, empty, zero or hold a null or non-finite number,
    link with nothing.  Ids are whole numbers; different vectors of one id share
    their links.  An empty table gives an empty result.
    """
    vectors = unit_vectors(table, id_col, vector_col, label_col)
    same = F.when(F.col("vector").isNotNull(), F.sha2(F.to_json(F.struct("vector")), 256))
    rows = written(vectors.withColumn("same", same), "vectors")
    # equal vectors count once, with the number of their copies
    distinct = written(
        rows.filter(F.col("same").isNotNull()).groupBy("label", "same").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    links = written(vector_links(distinct, least), "vector-links")
    counts = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    known = (
        distinct.drop("vector")
        .join(counts, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            "label",
            "same",
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        rows.drop("vector")
        .join(known, ["label", "same"], "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    )
