"""Near-duplicate vectors: spherical k-means cells and blocked cosine products.

Vectors are linked when their cosine is at least ``least``. Equal vectors are
one class from the start. Classes go to the cell of their nearest centroid; a
class that lies within ``sqrt(2 - 2 * least) / 2`` of the border to another cell
is also that cell's guest. Of two linked vectors in different cells one is
always that near to the border, so each link is seen in some cell.

A cell's own classes are compared with all that visit it, guests never with
guests. Both are cut into blocks, and each pair of blocks is one matrix product. Only
each class's number of links and its local group's smallest member leave a
task, never pairs; groups are then joined into connected components, of which
the vector with the smallest id is kept.

Defined cases: null and zero vectors and those with null or non-finite parts
are linked with nothing; shorter vectors count as padded with zeros; rows that
repeat a vec_id are counted as rows; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.functions.shipping import ship_by_value
from pricewake.llm.components import connected
from pricewake.llm.tables import written

SAMPLE_ROWS = 50_000  # most vectors that k-means is fitted on
CELL_ROWS, MOST_CELLS = 1_000, 2_048
BLOCK_ROWS = 1_024  # own classes of a cell in one product
VISITOR_ROWS = 4 * BLOCK_ROWS


def unit(rows: list[np.ndarray], width: int) -> np.ndarray:
    """The rows, none of which is zero, padded and scaled to length 1."""
    x = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        x[i, :len(row)] = row
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Unit centroids of the directions ``x``."""
    rng = np.random.default_rng(seed)
    centroids = x[np.sort(rng.choice(len(x), min(cells, len(x)), replace=False))]
    for _ in range(rounds):
        home = np.concatenate([(x[i:i + 4096] @ centroids.T).argmax(axis=1) for i in range(0, len(x), 4096)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, x)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centroids)
    return np.unique(centroids, axis=0)


def visits(x: np.ndarray, centroids: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's home cell, and which cells it is in as their own or as a guest."""
    near = x @ centroids.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * (centroids @ centroids.T), 1e-12))
    lead = near[np.arange(len(x)), home][:, None] - near
    return home, lead <= (slack + 1e-9) * apart[home]


def least_members(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the edges (a, b) join it to."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept."""
    value = F.col("embedding")
    usable = F.coalesce(F.exists(value, lambda v: v != 0) & F.forall(
        value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, value).alias("embedding"))
    classes = written(rows.filter("embedding is not null and vec_id is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("times")), "classes")
    count, width = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    groups = linked_classes(classes, count, width, least) if count else None
    if groups is None:
        found = classes.select("embedding", "node", "times", F.lit(0).alias("links"), F.col("node").alias("component"))
    else:
        links, components = groups
        found = classes.join(links, "node", "left").join(components, "node", "left").select(
            "embedding", "node", "times", F.coalesce("links", F.lit(0)).alias("links"),
            F.coalesce("component", "node").alias("component"))
    found = found.withColumnRenamed("embedding", "_of")
    component = F.coalesce("component", "vec_id")
    return rows.join(found, F.col("embedding") == F.col("_of"), "left").select(
        "vec_id", F.coalesce(F.col("links") + F.col("times") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def linked_classes(classes: DataFrame, count: int, width: int, least: float) -> tuple[DataFrame, DataFrame]:
    """(node, links) and (node, component) of the classes that are linked with others."""
    context = classes.sparkSession.sparkContext
    cells = min(MOST_CELLS, count // CELL_ROWS + 1)
    drawn = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE_ROWS / count)) + 1
    sample = classes.filter(drawn).select("embedding").limit(SAMPLE_ROWS).toPandas()["embedding"]
    centroids = context.broadcast(spherical_kmeans(unit(list(sample), width), cells))
    slack = float(np.sqrt(max(0.0, 2 - 2 * least)) / 2)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                x = unit([np.asarray(v.values, float) for v in part.column(0)], width)
                home, inside = visits(x, centroids.value, slack)
                row, cell = np.nonzero(inside)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int32()), pa.array(home[row], pa.int32()), part.column(1).take(pa.array(row)),
                     part.column(2).take(pa.array(row)), part.column(0).take(pa.array(row))],
                    ["cell", "home", "node", "times", "embedding"])

    kind = classes.schema["embedding"].dataType.simpleString()
    members = classes.select("embedding", "node", "times").mapInArrow(
        assign, f"cell int, home int, node long, times long, embedding {kind}")
    blocks = lambda rows, size: F.ceil(rows / size).cast("int")
    # One row per cell, at most MOST_CELLS.
    sizes = written(members.groupBy("cell").agg(
        blocks(F.count_if(F.col("home") == F.col("cell")), BLOCK_ROWS).alias("own_blocks"),
        blocks(F.count("*"), VISITOR_ROWS).alias("visitor_blocks")), "sizes")
    dealt = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    each = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    as_visitor = F.transform(each("own_blocks"), lambda i: F.struct(
        F.lit(False).alias("own"), i.alias("one"), dealt("visitor_blocks").alias("two")))
    as_own = F.transform(each("visitor_blocks"), lambda j: F.struct(
        F.lit(True).alias("own"), dealt("own_blocks").alias("one"), j.alias("two")))
    blocked = (members.join(F.broadcast(sizes), "cell").filter("own_blocks > 0")
               .withColumn("at", F.explode(F.when(F.col("home") == F.col("cell"), F.concat(as_visitor, as_own))
                                           .otherwise(as_visitor)))
               .select("cell", "at.*", "home", "node", "times", "embedding"))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        cell = key[0]
        group = group.sort_values("node", ignore_index=True)
        x = unit(list(group["embedding"]), width)
        home, own, node, times = (group[c].to_numpy() for c in ("home", "own", "node", "times"))
        first, second = np.flatnonzero(own), np.flatnonzero(~own)
        a, b = [first[:0]], [first[:0]]
        for start in range(0, len(first), 256):
            part = first[start:start + 256]
            i, j = np.nonzero(x[part] @ x[second].T >= least)
            a.append(part[i])
            b.append(second[j])
        a, b = np.concatenate(a), np.concatenate(b)
        # Pairs within the cell are seen from both sides; those with a guest also in
        # the guest's cell if a visits it, and count in the first of the two cells.
        inside = visits(x, centroids.value, slack)[1]
        keep = np.where(home[b] == cell, node[a] < node[b], (home[b] > cell) | ~inside[a, home[b]])
        a, b = a[keep], b[keep]
        links = np.bincount(a, times[b], len(node)) + np.bincount(b, times[a], len(node))
        root = node[least_members(len(node), a, b)]
        some = links > 0
        return pd.DataFrame({"node": node[some], "links": links[some].astype(np.int64), "root": root[some]})

    found = written(blocked.groupBy("cell", "one", "two").applyInPandas(compare, "node long, links long, root long"), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    return links, connected(found.select(F.col("node").alias("a"), F.col("root").alias("b")))


ship_by_value(__name__)
