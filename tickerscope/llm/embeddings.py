"""Near-duplicate vectors by cosine, in tiles along the principal components.

Vectors are turned so that their leading dimensions hold most of what tells them apart. Sorted by
the first, they are cut into tiles; two tiles meet only if their ranges allow a cosine above the
threshold. Within a pair of tiles products are summed from the leading dimensions on, what is left is
bounded by the norms of the rest, and pairs that can't reach the threshold are given up early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.components import components
from tickerscope.llm.tables import read, stored

THRESHOLD = 0.98
TILE = 512
STEPS = (8, 24)
#: More than rounding can change a cosine; pairs this close to the threshold are computed anew.
SLACK = 1e-9


def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sum of outer products of a partition's unit vectors."""
    total = None
    for batch in batches:
        if len(batch):
            x = np.stack(batch["unit"].to_numpy())
            total = x.T @ x if total is None else total + x.T @ x
    if total is not None:
        yield pd.DataFrame({"i": np.arange(len(total)), "row": list(total)})


def principal_axes(units: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes of vectors of this width, those with the largest second moment first."""
    sums = (units.where(F.size("unit") == width).select("unit").mapInPandas(moments, "i int, row array<double>")
            .select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas())
    matrix = np.zeros((width, width))
    matrix[sums["i"], sums["j"]] = sums["v"]
    return np.linalg.eigh((matrix + matrix.T) / 2)[1][:, ::-1].copy()


def links_between(x: np.ndarray, y: np.ndarray, turned_x: np.ndarray, turned_y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows whose cosine reaches the threshold."""
    done, sums, left = 0, None, None
    for step in (*STEPS, x.shape[1]):
        if step <= done or step > x.shape[1]:
            continue
        if left is None:
            sums = turned_x[:, :step] @ turned_y[:, :step].T
            rest = np.outer(np.linalg.norm(turned_x[:, step:], axis=1), np.linalg.norm(turned_y[:, step:], axis=1))
            left = np.nonzero(sums + rest >= threshold - SLACK)
            sums = sums[left]
        else:
            i, j = left
            sums = sums + np.einsum("ij,ij->i", turned_x[i, done:step], turned_y[j, done:step])
            rest = np.linalg.norm(turned_x[:, step:], axis=1)[i] * np.linalg.norm(turned_y[:, step:], axis=1)[j]
            keep = sums + rest >= threshold - SLACK
            left, sums = (i[keep], j[keep]), sums[keep]
        done = step
    i, j = left
    exact = np.einsum("ij,ij->i", x[i], y[j]) / np.sqrt(np.einsum("ij,ij->i", x[i], x[i]) * np.einsum("ij,ij->i", y[j], y[j]))
    return i[exact >= threshold], j[exact >= threshold]


def spanning_links(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row to the first of its component: as connected as all pairs, but no more than rows."""
    root = np.arange(len(ids))
    while len(i):
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        root = root[root]
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return ids[moved], ids[root[moved]]


def comparable_classes(rows: DataFrame) -> DataFrame:
    """Equal vectors of one label as one row: the smallest id, the copies and the unit vector."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    whole = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
            .where(whole).withColumn("norm", norm).where("norm > 0")
            .groupBy("label", "key", "key2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                                                 F.first("vector").alias("vector"), F.first("norm").alias("norm"))
            .select("label", "key", "key2", "id", "copies", F.size("vector").alias("width"), "vector",
                    F.transform("vector", lambda v: v / F.col("norm")).alias("unit")))


def tiles(classes: DataFrame, axes: dict[int, np.ndarray]) -> DataFrame:
    """Runs of at most :data:`TILE` vectors of a label, in order of their first principal component."""
    shared = classes.sparkSession.sparkContext.broadcast({w: a[:, 0] for w, a in axes.items()})

    def led(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["lead"] = [float(u @ shared.value[len(u)]) for u in batch.pop("unit")]
            yield batch

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, width), rows in batch.groupby(["label", "width"], sort=False):
                for at in range(0, len(rows), TILE):
                    part = rows.iloc[at:at + TILE]
                    yield pd.DataFrame([{"label": label, "width": width, "low": part["lead"].min(), "high": part["lead"].max(),
                                         "ids": part["id"].tolist(), "copies": part["copies"].tolist(),
                                         "vectors": np.stack(part["vector"].to_numpy()).tobytes()}])

    ordered = classes.select("label", "width", "id", "copies", "vector", "unit").mapInPandas(
        led, "label int, width int, id long, copies long, vector array<double>, lead double")
    packed = (ordered.repartitionByRange("label", "width", "lead").sortWithinPartitions("label", "width", "lead").mapInPandas(
        cut, "label int, width int, low double, high double, ids array<long>, copies array<long>, vectors binary"))
    return stored(packed.withColumn("tile", F.monotonically_increasing_id()), "embeddings/tiles")


def tile_links(cut: DataFrame, axes: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """From every pair of tiles that can hold links: ``id, other`` links that connect what is linked, and
    ``id, n`` with how many vectors of the pair's other side an id is linked to."""
    reach = float(np.sqrt(2 - 2 * threshold)) + SLACK
    name = lambda df, p: df.select("label", "width", *[F.col(c).alias(p + c) for c in ("tile", "low", "high")])
    pairs = (name(cut, "a_").join(name(cut, "b_"), ["label", "width"])
             .where((F.col("a_tile") <= F.col("b_tile")) & (F.col("a_low") - F.col("b_high") <= reach)
                    & (F.col("b_low") - F.col("a_high") <= reach)))
    sides = pairs.select("a_tile", "b_tile", F.explode(F.array_distinct(F.array("a_tile", "b_tile"))).alias("tile"))
    shared = cut.sparkSession.sparkContext.broadcast(axes)

    def compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("tile")
        width = int(rows["width"].iloc[0])
        sets = [np.frombuffer(v, dtype=np.float64).reshape(-1, width) for v in rows["vectors"]]
        ids, copies = [np.asarray(i) for i in rows["ids"]], [np.asarray(c) for c in rows["copies"]]
        turned = [(v / np.linalg.norm(v, axis=1, keepdims=True)) @ shared.value[width] for v in sets]
        alone = len(sets) == 1
        i, j = links_between(sets[0], sets[-1], turned[0], turned[-1], threshold)
        if alone:
            i, j = i[i < j], j[i < j]
        j_at = j + (0 if alone else len(ids[0]))
        ids, copies = np.concatenate(ids), np.concatenate(copies)
        a, b = spanning_links(ids, i, j_at)
        n = np.bincount(i, copies[j_at], len(ids)) + np.bincount(j_at, copies[i], len(ids))
        linked = np.flatnonzero(n)
        return pd.DataFrame({"id": np.concatenate([a, ids[linked]]),
                             "other": pd.array(np.concatenate([b, np.zeros(len(linked), dtype=np.int64)]), dtype="Int64"),
                             "n": np.concatenate([np.zeros(len(a)), n[linked]]).astype(np.int64)})

    return (sides.join(cut.select("tile", "width", "ids", "copies", "vectors"), "tile").groupBy("a_tile", "b_tile")
            .applyInPandas(compared, "id long, other long, n long"))


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``).

    Vectors of one label and length are linked if their cosine reaches ``threshold``. Rows whose id,
    label or vector is null, whose vector is zero or has a null or non-finite part, link with nothing.
    Repeated rows are vectors of their own, linked with each other; those that share an id share a component.
    """
    rows = vectors.select("vec_id", F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.withColumns({"key": F.xxhash64("vector"), "key2": F.xxhash64(F.lit(2), "vector")})
    classes = stored(comparable_classes(rows), "embeddings/classes")
    widths = [r.width for r in classes.select("width").distinct().collect()]
    axes = {w: principal_axes(classes, w) for w in widths}
    found = stored(tile_links(tiles(classes, axes), axes, threshold), "embeddings/links")
    roots = components(found.where("n = 0").select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.where("n > 0").groupBy("id").agg(F.sum("n").alias("n"))
    known = (classes.select("label", "key", "key2", "id", "copies").join(counts, "id", "left").join(roots, "id", "left")
             .select("label", "key", "key2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return (rows.join(known, ["label", "key", "key2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate links and component of every embedding."""
    return near_duplicates(read(spark, folder, "embeddings"))
