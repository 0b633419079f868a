"""Near-identical vectors by tiled comparison along principal components.

Vectors are turned so that their first coordinates vary most.  Two tiles of
vectors are compared over the leading coordinates first; what the remaining
ones can still add is bounded by their norms, and pairs that cannot reach the
threshold are dropped before the rest is computed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.llm.components import components
from firecell.llm.session import prepare, settled

TILE = 1024
LEADING = 16
ROUNDING = 1e-9


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column as double-precision rows, shorter vectors filled up with zeros."""
    lengths = np.diff(np.append(vectors.offsets.to_numpy(), []))
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal axes (columns) of all unit vectors, most important first."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column("embedding"), width)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])

    cells = (vectors.select("embedding").mapInArrow(products, "cell bigint, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow())
    if not len(cells):
        return np.eye(width)
    return np.linalg.eigh(cells["value"].to_numpy().reshape(width, width))[1][:, ::-1]


def linked_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``left`` and ``right`` have a cosine of at least ``least``."""
    unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right)]
    a, b = (x @ axes for x in unit)
    sums = a[:, :LEADING] @ b[:, :LEADING].T
    rest = [np.linalg.norm(x[:, LEADING:], axis=1) for x in (a, b)]
    out = np.zeros(sums.shape, dtype=bool)
    i, j = np.nonzero(sums + np.outer(*rest) >= least - ROUNDING)
    for at in range(0, len(i), 1 << 16):
        x, y = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
        dots = np.einsum("ij,ij->i", left[x], right[y])
        out[x, y] = dots / (np.linalg.norm(left[x], axis=1) * np.linalg.norm(right[y], axis=1)) >= least
    return out


def _smallest_reachable(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row and column of a tile, the smallest id its links inside the tile reach."""
    far = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a, np.where(linked, b[None, :], far).min(axis=1))
        new_b = np.minimum(b, np.where(linked, new_a[:, None], far).min(axis=0))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def link_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Reads ``vec_id`` (bigint), ``embedding`` (array of floats) and ``label``;
    other columns are ignored.  A vector without label or id, or one that is
    null, zero, or holds a null or non-finite component, is linked with
    nothing.  Shorter vectors are compared as if filled up with zeros.

    Returns per input row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept``.

    Equal vectors are compared once.  A label's vectors are dealt into tiles
    of about ``TILE``; each pair of tiles is one step, and it returns a count
    and the smallest reachable id per vector, never the pairs.
    """
    spark = prepare(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", "label")
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound
                           & F.exists("embedding", lambda x: x != 0))
    distinct = settled(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    width = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    shared = spark.sparkContext.broadcast(principal_axes(distinct, width))

    sizes = distinct.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    tiles = (distinct.join(sizes, "label").withColumn("tile", F.expr(f"pmod(xxhash64(id), ceil(n / {TILE}))"))
             .groupBy("label", "tile").agg(F.collect_list(F.struct("id", "copies", "embedding")).alias("rows")))
    tiles = settled(tiles)
    meetings = (tiles.join(tiles.select("label", F.col("tile").alias("other"), F.col("rows").alias("others")), "label")
                .where("tile <= other").repartition("label", "tile", "other"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                same = batch.column("tile")[row] == batch.column("other")[row]
                sides = [batch.column(c)[row].values for c in ("rows", "others")]
                (a, copies_a), (b, copies_b) = ([side.field(c).to_numpy() for c in ("id", "copies")] for side in sides)
                linked = linked_pairs(*(_matrix(side.field("embedding"), width) for side in sides), axes, least)
                if same:
                    np.fill_diagonal(linked, False)
                low_a, low_b = _smallest_reachable(linked, a, b)
                out = [(a, linked @ copies_b, low_a)] + ([] if same else [(b, copies_a @ linked, low_b)])
                for ids, links, low in out:
                    some = links > 0
                    yield pa.record_batch([pa.array(x[some]) for x in (ids, links, low)], names=["id", "links", "low"])

    found = settled(meetings.mapInArrow(compare, "id bigint, links bigint, low bigint"))
    groups = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    classes = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(groups, F.col("id") == groups.node, "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (vectors.join(classes, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
