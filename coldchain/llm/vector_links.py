"""Near-duplicate vectors by exact cosine, compared in tiles along principal axes.

Vectors are turned so that the directions of most variance come first. Two vectors whose first
coordinates differ by more than the distance that the threshold allows can't be linked, so only
cells next to each other along that axis are compared, in tiles of bounded size. Within a tile the
products of the leading coordinates are summed first; the rest can add no more than the product of
the remaining norms, and pairs that can't reach the threshold any more are dropped. What is left is
decided by the cosine of the original vectors in double precision.

The axes come from a sample and only order the work: any axes give the same links. Equal vectors are
compared once, and a tile returns counts and its connected groups, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from hashlib import blake2b
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldchain.llm.staging import connected, staged

THRESHOLD = 0.93
#: Distinct vectors from which the principal axes are found.
AXES_SAMPLE = 4096
#: Vectors of a cell that go to one tile side; their number over this gives the number of tiles.
TILE_VECTORS = 2048
_SLACK = 1e-9


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group (label and dimension) and digest of each vector; both NULL where it can't be compared."""
    for batch in batches:
        ids, labels, vectors = batch.columns
        groups, digests = [], []
        for label, vector in zip(labels.to_pylist(), vectors, strict=True):
            x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0 if vector.is_valid else np.zeros(0)
            fine = label is not None and len(x) and np.isfinite(x).all() and x.any()
            groups.append(f"{label}/{len(x)}" if fine else None)
            digests.append(blake2b(x.tobytes(), digest_size=16).digest() if fine else None)
        yield pa.RecordBatch.from_arrays([ids, pa.array(groups, pa.string()), pa.array(digests, pa.binary())], ["vec_id", "grp", "digest"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_axes(sample: list[list[float]]) -> dict[int, np.ndarray]:
    """For each dimension in the sample, its axes as columns, those of most variance first."""
    axes = {}
    for d in {len(v) for v in sample}:
        x = _unit(np.array([v for v in sample if len(v) == d], dtype=np.float64))
        axes[d] = np.linalg.eigh(np.cov(x, rowvar=False).reshape(d, d) if len(x) > 1 else np.eye(d))[1][:, ::-1].copy()
    return axes


def tile_links(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a and of b whose cosine reaches the threshold."""
    a, b = _unit(a), _unit(b)
    ya, yb = a @ axes, b @ axes
    d = a.shape[1]
    reached = np.zeros((len(a), len(b)))
    done = 0
    for upto in sorted({max(1, d // 8), max(1, d // 4), max(1, d // 2)}):
        reached += ya[:, done:upto] @ yb[:, done:upto].T
        rest = [np.sqrt((y[:, upto:] ** 2).sum(axis=1)) for y in (ya, yb)]
        open_ = reached + np.outer(*rest) >= threshold - _SLACK
        done = upto
        if np.count_nonzero(open_) <= 0.02 * open_.size:
            break
    i, j = np.nonzero(open_)
    links = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 65536]], b[j[k : k + 65536]]) >= threshold for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
    return i[links], j[links]


def _smallest_reached(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 joined by i-j, the smallest node that each one reaches."""
    label = np.arange(n)
    while len(i):
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        new = np.minimum(new, new[label])
        if (new == label).all():
            break
        label = new
    return label


def vector_links(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links and groups of near-duplicate vectors with equal labels.

    ``vectors`` has vec_id, label and embedding. Returns, per row, vec_id, n_links (other vectors
    linked directly), component_id (smallest vec_id reachable) and kept (it is that one). Vectors
    that are NULL, empty, zero or hold NULL or non-finite values, and those without a label, link
    with nothing; vectors of different length are never compared.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "label", "embedding")
    usable = staged(vectors.mapInArrow(_usable, "vec_id long, grp string, digest binary"), "vectors")
    classes = usable.where("grp is not null").groupBy("grp", "digest").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = staged(classes.join(vectors.select(F.col("vec_id").alias("first"), "embedding"), "first").select("first", "grp", "copies", "embedding"), "distinct-vectors")
    axes = principal_axes([r[0] for r in distinct.orderBy(F.xxhash64("first")).select("embedding").limit(AXES_SAMPLE).collect()])
    # a length that the sample misses is compared along its own coordinates
    sent = spark.sparkContext.broadcast(axes)
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = []
            for vector in batch.column("embedding"):
                x = _unit(vector.values.to_numpy(zero_copy_only=False).astype(np.float64)[None])[0]
                lead = x @ sent.value[len(x)][:, 0] if len(x) in sent.value else x[0]
                cell.append(int(np.floor(lead / reach)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], [*batch.schema.names, "cell"])

    placed = distinct.mapInArrow(cells, "first long, grp string, copies long, embedding array<float>, cell int")
    blocks = placed.groupBy("grp", "cell").agg(F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias("k"))
    blocks = staged(blocks, "vector-cells")
    near = [blocks.select("grp", (F.col("cell") - step).alias("cell"), F.col("k").alias(name)) for step, name in ((-1, "k_before"), (1, "k_after"))]
    blocks = blocks.join(near[0], ["grp", "cell"], "left").join(near[1], ["grp", "cell"], "left").fillna(0, ["k_before", "k_after"])
    tiles = """concat(
        transform(sequence(0, k - 1), j -> struct(cell as c, least(block, j) as i, 0 as step, greatest(block, j) as j, if(block <= j, 0, 1) as side)),
        if(k_after > 0, transform(sequence(0, k_after - 1), j -> struct(cell as c, block as i, 1 as step, j as j, 0 as side)), array()),
        if(k_before > 0, transform(sequence(0, k_before - 1), j -> struct(cell - 1 as c, j as i, 1 as step, block as j, 1 as side)), array()))"""
    dealt = placed.join(blocks, ["grp", "cell"]).withColumn("block", F.expr("cast(pmod(xxhash64(first), k) as int)"))
    dealt = dealt.select("first", "grp", "copies", "embedding", F.explode(F.expr(tiles)).alias("t")).select("first", "grp", "copies", "embedding", "t.*")

    def compare(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        ids, copies, x = table["first"].to_numpy(), table["copies"].to_numpy(), _matrix(table["embedding"])
        own = table["step"][0].as_py() == 0 and table["i"][0].as_py() == table["j"][0].as_py()
        left = np.flatnonzero(side == 0)
        right = left if own else np.flatnonzero(side == 1)
        turn = sent.value.get(x.shape[1], np.eye(x.shape[1]))
        order = np.argsort(ids, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        counts, joined = np.zeros(len(ids), dtype=np.int64), [(np.zeros(0, int), np.zeros(0, int))]
        for a in range(0, len(left), 512):
            for b in range(a if own else 0, len(right), 512):
                i, j = tile_links(x[left[a : a + 512]], x[right[b : b + 512]], turn, threshold)
                i, j = left[a + i], right[b + j]
                if own and a == b:
                    i, j = i[i < j], j[i < j]
                np.add.at(counts, i, copies[j])
                np.add.at(counts, j, copies[i])
                low = _smallest_reached(len(ids), rank[i], rank[j])
                moved = np.flatnonzero(low != np.arange(len(low)))
                joined.append((moved, low[moved]))
        low = _smallest_reached(len(ids), *(np.concatenate(x) for x in zip(*joined, strict=True)))
        linked = counts > 0
        return pa.table({"a": ids[linked], "n": counts[linked], "b": ids[order[low[rank[linked]]]]})

    found = staged(dealt.groupBy("grp", "c", "step", "i", "j").applyInArrow(compare, "a long, n long, b long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = connected(found.select("a", "b")).withColumnRenamed("id", "first")
    classes = classes.join(counts, "first", "left").join(groups, "first", "left")
    members = usable.join(classes, ["grp", "digest"], "left")
    component = F.coalesce("component", "first", "vec_id")
    return members.select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"),
    )
