"""Near-duplicate vectors by a forest of random-projection trees.

Vectors link when their cosine reaches a threshold. Candidates come from trees that split the vectors again and again
at the median of a random direction:

1. Equal directions form one class, of which one vector goes on.
2. One tree deals all vectors to tasks. Where many lie close together, they are folded into a ball: a centre and the
   largest angle to it, at most half of the angle that links. All members of a ball link with each other, and a group
   of a million near copies becomes a few hundred balls without comparing all pairs.
3. Several other trees deal out the balls. Those near a split go to both sides, so that neighbours meet in a leaf of
   some tree. Only members of one leaf are compared, by coarse vectors whose error is known and allowed for.
4. Pairs of balls are verified. The angle between the centres mostly tells that all members link, or that none do; where
   it does not, the members are compared in double precision.

Every link that is reported is exact. A link can only be missed if two vectors never meet in a leaf. The trees are
fitted to a sample of at most SAMPLE vectors; all vectors are dealt out and compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.llm.near_duplicates import merge_components
from kindling.sources.staging import staged

COSINE = 0.9
TREES = 8
SAMPLE = 20_000
#: Sampled vectors behind each leaf, rows that a leaf should get, and rows that are compared in one go.
SAMPLED_A_LEAF, LEAF_ROWS, BLOCK_ROWS = 16, 4096, 1024
#: Share of the rows on each side of a split that go to both sides.
OVERLAP = 0.05
#: Angles in radians that rounding in double and in single precision can be wrong by.
DOUBLE_ERROR, SINGLE_ERROR = 1e-7, 1e-3
#: Classes with more than this share of all rows are joined by broadcast; there are less than a thousand.
FREQUENT_SHARE = 0.001


def unit_rows(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors scaled to length one, in double precision; shorter ones are filled up with zeros."""
    sizes = np.asarray(vectors.value_lengths())
    units = np.zeros((len(sizes), dims))
    units[np.arange(dims) < sizes[:, None]] = np.asarray(vectors.flatten())
    units /= np.abs(units).max(axis=1, keepdims=True)
    return units / np.linalg.norm(units, axis=1, keepdims=True)


class ProjectionTrees:
    """Trees that split at the median height of a sample along one random direction a level."""

    def __init__(self, sample: np.ndarray, levels: int, trees: int, overlap: float) -> None:
        self.directions = np.random.default_rng(trees).standard_normal((trees, levels, sample.shape[1]))
        self.cuts: list[list[np.ndarray]] = []
        for directions in self.directions:
            places, cuts = np.zeros(len(sample), np.int64), []
            for level, heights in enumerate((sample @ directions.T).T):
                # Two cuts a node: what is below the upper one goes left, what is not below the lower one goes right.
                by_node = (heights[places == node] for node in range(1 << level))
                cuts.append(np.array([np.quantile(x, [0.5 - overlap, 0.5, 0.5 + overlap]) if len(x) else np.zeros(3) for x in by_node]))
                places = 2 * places + (heights >= cuts[-1][places, 1])
            self.cuts.append(cuts)

    def leaves(self, units: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tree, row numbers and the leaf that each goes to; a row can go to several."""
        for tree, (directions, cuts) in enumerate(zip(self.directions, self.cuts)):
            rows, places = np.arange(len(units)), np.zeros(len(units), np.int64)
            for heights, cut in zip((units @ directions.T).T, cuts):
                left, right = heights[rows] < cut[places, 2], heights[rows] >= cut[places, 0]
                rows, places = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * places[left], 2 * places[right] + 1])
            yield rows, places + (tree << 32)


def blocks(units: np.ndarray, overlap: float) -> Iterator[np.ndarray]:
    """Row numbers of at most BLOCK_ROWS neighbours each, split further along random directions."""
    rng, waiting = np.random.default_rng(len(units)), [np.arange(len(units))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= BLOCK_ROWS:
            yield rows
            continue
        ordered = rows[np.argsort(units[rows] @ rng.standard_normal(units.shape[1]))]
        half, both = len(rows) // 2, int(len(rows) * overlap)
        waiting += [ordered[: half + both], ordered[half - both :]]


def _angles(units: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ (centre / np.linalg.norm(centre)), -1, 1))


def fold_balls(units: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first member of each row's ball, and for first members the centre and the largest angle to it.

    No member is farther than ``limit`` from its centre. A row without close neighbours is a ball of its own.
    """
    ball, centres = np.arange(len(units)), units.astype(np.float32)
    radius = np.full(len(units), DOUBLE_ERROR)
    for rows in blocks(units, 0):
        near = units[rows] @ units[rows].T >= math.cos(limit)
        free = near.sum(axis=1) > 1
        for i in range(len(rows)):
            if not free[i]:
                continue
            members = rows[near[i] & free]
            centre = units[members].mean(axis=0).astype(np.float32)
            angles = _angles(units[members], centre.astype(float))
            inside = members[angles <= limit]
            free[i] = False
            if len(inside) > 1:
                free &= ~np.isin(rows, inside)
                ball[inside], centres[inside[0]], radius[inside[0]] = inside[0], centre, angles[angles <= limit].max()
    return ball, centres, radius


def _cosine(a: str, b: str) -> Column:
    product = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: F.coalesce(p.cast("double") * q, F.lit(0.0))), F.lit(0.0), lambda s, p: s + p)
    return product(a, b) / F.sqrt(product(a, a)) / F.sqrt(product(b, b))


def _usable(vector: Column) -> Column:
    """The vector scaled by its largest component, which keeps squares finite; missing where it has no direction."""
    values = F.transform(vector, lambda x: x.cast("double"))
    largest = F.array_max(F.transform(values, F.abs))
    # Bound as fields, or the largest component would be looked for again at every step.
    scaled = F.transform(F.array(F.struct(values.alias("v"), largest.alias("m"))), lambda x: F.when(
        ~F.exists(x["v"], lambda y: y.isNull() | F.isnan(y)) & (x["m"] > 0) & (x["m"] < float("inf")), F.transform(x["v"], lambda y: y / x["m"])
    ))
    return scaled[0]


def _fold(classes: DataFrame, dims: int, trees: ProjectionTrees, limit: float) -> DataFrame:
    """``id``, ``ball`` and, for the first member of each ball, its ``centre``, ``radius`` and number of rows ``size``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (rows, leaves), = trees.leaves(unit_rows(batch["vector"], dims))
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, pa.array(leaves)], [*batch.schema.names, "leaf"])

    def fold(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ball, centres, radius = fold_balls(unit_rows(table["vector"].chunk(0), dims), limit)
        ids, first = table["id"].to_numpy(), ball == np.arange(len(ball))
        sizes = np.bincount(ball, table["copies"].to_numpy(), len(ball)).astype(np.int64)
        listed = pa.array([x if f else None for x, f in zip(centres, first)], pa.list_(pa.float32()))
        columns = [ids, ids[ball], listed, pa.array(radius, mask=~first), pa.array(sizes, mask=~first)]
        return pa.table(columns, ["id", "ball", "centre", "radius", "size"])

    kind = dict(classes.dtypes)["vector"]
    dealt = classes.select("id", "copies", "vector").mapInArrow(deal, f"id long, copies long, vector {kind}, leaf long")
    return dealt.groupBy("leaf").applyInArrow(fold, "id long, ball long, centre array<float>, radius double, size long")


def _meeting_balls(balls: DataFrame, dims: int, trees: ProjectionTrees, angle: float) -> DataFrame:
    """Pairs of balls that share a leaf and may hold vectors that link; ``a`` is the smaller."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_rows(batch["centre"], dims)
            codes = np.rint(units * (127 / np.abs(units).max(axis=1, keepdims=True))).astype(np.int8)
            coarse = codes / np.linalg.norm(codes.astype(float), axis=1, keepdims=True)
            reach = batch["radius"].to_numpy() + np.arccos(np.clip((coarse * units).sum(axis=1), -1, 1))
            ids, packed = batch["ball"].to_numpy(), pa.array([x.tobytes() for x in codes], pa.binary())
            for rows, leaves in trees.leaves(units):
                yield pa.RecordBatch.from_arrays([pa.array(leaves), pa.array(ids[rows]), packed.take(pa.array(rows)), pa.array(reach[rows])], ["leaf", "ball", "code", "reach"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        units = np.frombuffer(b"".join(rows["code"]), np.int8).reshape(len(rows), dims).astype(np.float32)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        ids, reach, found = rows["ball"].to_numpy(), rows["reach"].to_numpy(), [np.empty((0, 2), np.int64)]
        for part in blocks(units, OVERLAP):
            cosines = units[part] @ units[part].T
            x, y = np.nonzero(np.triu(cosines >= math.cos(min(math.pi, angle + 2 * reach[part].max() + SINGLE_ERROR)), 1))
            near = np.arccos(np.clip(cosines[x, y], -1, 1)) <= angle + reach[part[x]] + reach[part[y]] + SINGLE_ERROR
            found.append(np.sort(np.stack([ids[part[x[near]]], ids[part[y[near]]]], axis=1), axis=1))
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    dealt = balls.select("ball", "centre", "radius").mapInArrow(deal, "leaf long, ball long, code binary, reach double")
    return dealt.groupBy("leaf").applyInPandas(compare, "a long, b long").distinct()


def similar_vectors(
    vectors: DataFrame, cosine: float = COSINE, trees: int = TREES, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row; ``cosine`` is above 0.

    The component is the smallest id that links lead to, and of each component one row is kept, the one with that id. A
    vector that is missing, zero, or holds a missing or non-finite component links with nothing. Shorter vectors are
    compared as if they ended in zeros. Rows with equal vectors link, also where they repeat an id. A row without an id
    takes part; its component is missing if no other row in it has one. Other columns are not read.
    """
    angle = math.acos(cosine)
    given = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
    scaled = _usable(F.col("vector"))
    key = F.when(scaled.isNotNull(), F.struct(F.xxhash64(scaled), F.xxhash64(F.lit(1), scaled)))
    given = staged(given.withColumn("key", key), "vectors")
    copies = staged(given.where("key is not null").groupBy("key").agg(F.min("row").alias("id"), F.count("*").alias("copies")), "vector-classes")
    firsts = copies.select(F.col("id").alias("row"), "id", "copies")
    classes = staged(given.select("row", "vector").join(firsts, "row").select("id", "copies", "vector"), "vector-firsts")
    count, dims = classes.agg(F.count("*"), F.max(F.size("vector"))).first()

    drawn = classes.where(F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53) * count < SAMPLE).select("vector").toArrow().combine_chunks()
    sample = unit_rows(drawn["vector"].chunk(0), dims) if drawn.num_rows else np.zeros((0, dims or 0))
    levels = max(0, min(math.ceil(math.log2(max(count, 1) / LEAF_ROWS)), int(math.log2(max(len(sample), 1) / SAMPLED_A_LEAF))))
    folded = staged(_fold(classes, dims, ProjectionTrees(sample, levels, 1, 0), angle / 2 - DOUBLE_ERROR), "vector-balls")
    balls = folded.where("centre is not null").select("ball", "centre", "radius", "size")

    pairs = _meeting_balls(balls, dims, ProjectionTrees(sample, levels, trees, OVERLAP), angle)
    side = lambda s: balls.select(*[F.col(c).alias(f"{c}_{s}") for c in balls.columns]).withColumnRenamed(f"ball_{s}", s)
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("apart", F.acos(F.least(_cosine("centre_a", "centre_b"), F.lit(1.0))))
    reach = F.col("radius_a") + F.col("radius_b") + 2 * DOUBLE_ERROR
    pairs = pairs.where(F.col("apart") - reach <= angle).select("a", "b", "size_a", "size_b", (F.col("apart") + reach <= angle).alias("all_link"))
    pairs = staged(pairs, "ball-pairs")

    member = lambda s: folded.select("id", F.col("ball").alias(s)).join(classes, "id").select(s, *[F.col(c).alias(f"{c}_{s}") for c in classes.columns])
    single = pairs.where("not all_link").select("a", "b").join(member("a"), "a").join(member("b"), "b")
    single = staged(single.where(_cosine("vector_a", "vector_b") >= cosine).select("a", "b", "id_a", "id_b", "copies_a", "copies_b"), "single-links")
    both_ways = lambda links, end, size: links.select(F.inline(F.array(
        F.struct(F.col(f"{end[0]}").alias("id"), F.col(f"{size}_b").alias("n")), F.struct(F.col(f"{end[1]}").alias("id"), F.col(f"{size}_a").alias("n"))
    ))).groupBy("id").agg(F.sum("n").alias("n"))
    by_ball = both_ways(pairs.where("all_link"), ("a", "b"), "size").withColumnsRenamed({"id": "ball", "n": "ball_links"})
    by_member = both_ways(single, ("id_a", "id_b"), "copies").withColumnRenamed("n", "single_links")

    labels = balls.select(F.col("ball").alias("id"), F.col("ball").alias("component"))
    joined = merge_components(labels, pairs.where("all_link").select("a", "b").unionByName(single.select("a", "b")).distinct())
    placed = folded.select("id", "ball").join(balls.select("ball", "size"), "ball").join(joined.withColumnRenamed("id", "ball"), "ball")
    placed = placed.join(by_ball, "ball", "left").join(by_member, "id", "left")
    links = F.col("size") - 1 + F.coalesce("ball_links", F.lit(0)) + F.coalesce("single_links", F.lit(0))
    facts = staged(copies.join(placed.select("id", "component", links.alias("n_links")), "id"), "vector-links")

    # Frequent vectors are joined where they are read, the others by a shuffle that no single key fills.
    total = given.count()
    frequent = F.broadcast(facts.where(F.col("copies") > FREQUENT_SHARE * total))
    rest = given.select("row", "vec_id", "key").join(frequent.select("key"), "key", "left_anti")
    rows = given.select("row", "vec_id", "key").join(frequent, "key").unionByName(rest.join(facts, "key", "left"), allowMissingColumns=True)
    rows = staged(rows.select("row", "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", -1 - F.col("row")).alias("component")), "linked-vectors")
    order = F.struct(F.col("vec_id").isNull().alias("unnamed"), "vec_id", "row")
    names = rows.where("n_links > 0").groupBy("component").agg(F.min(order).alias("first"))
    big = rows.where("n_links > 0").groupBy("component").agg(F.count("*").alias("rows")).where(F.col("rows") > FREQUENT_SHARE * total)
    big = F.broadcast(names.join(big.select("component"), "component", "left_semi"))
    linked = rows.where("n_links > 0")
    named = linked.join(big, "component").unionByName(linked.join(big, "component", "left_anti").join(names, "component"))
    named = named.select("vec_id", "n_links", F.col("first.vec_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))
    return named.unionByName(rows.where("n_links = 0").select("vec_id", "n_links", F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings, whatever their labels."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
