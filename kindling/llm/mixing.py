"""Sampling a corpus so that its tokens follow target shares of several kinds at once.

A mixture is described by shares of, say, sources, languages and topics. Iterative proportional fitting rakes the
tokens of each combination that occurs (a cell): they are scaled to the source shares, then to the language shares,
then to the topic shares, and again, until all of them hold. No cell can give more than it has, so each turn ends by
cutting cells to their size. A document is then taken with the share of its cell that is wanted, decided by a hash
of its id, so that a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.sources.staging import staged

#: Combinations of categories that the Spark driver may rake; categories are few by nature.
MAX_CELLS = 1_000_000
MAX_TURNS = 2_000
TOLERANCE = 1e-9
CELL = "mixing cell"


def tempered_shares(cells: pd.DataFrame, column: str, power: float) -> dict[str, float]:
    """Target shares in proportion to the present ones to the given power: 1 keeps them, 0 makes all equal."""
    sizes = cells.groupby(column)["tokens"].sum()
    weights = np.where(sizes > 0, sizes.astype(float) ** power, 0)
    return dict(zip(sizes.index, weights / max(weights.sum(), 1e-300)))


def rake(cells: pd.DataFrame, targets: Mapping[str, Mapping[str, float]], share: float) -> np.ndarray:
    """How much of each cell to take (0 to 1), so that ``share`` of all tokens is taken with the target shares.

    ``cells`` has ``tokens`` and a column for each key of ``targets``; categories without a target are not taken.
    Where the targets ask for more than there is, the result is as close as the turns bring it.
    """
    available = cells["tokens"].to_numpy(float)
    total, wanted = available.sum() * share, available * share
    codes = {column: pd.factorize(cells[column]) for column in targets}
    sums = {column: np.array([targets[column].get(x, 0.0) for x in names]) * total for column, (_, names) in codes.items()}
    for _ in range(MAX_TURNS):
        before = wanted
        for column, (code, names) in codes.items():
            now = np.bincount(code, wanted, len(names))
            wanted = wanted * np.divide(sums[column], now, out=np.zeros(len(names)), where=now > 0)[code]
        wanted = np.minimum(wanted, available)
        if np.abs(wanted - before).sum() <= TOLERANCE * max(total, 1):
            break
    return np.divide(wanted, available, out=np.zeros(len(cells)), where=available > 0)


def sample_to_targets(
    docs: DataFrame,
    powers: Mapping[str, float],
    share: float,
    tokens: str = "n_tokens",
    id_column: str = "doc_id",
    targets: Mapping[str, Mapping[str, float]] | None = None,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``probability`` and the decision ``sampled``; columns of these names are replaced.

    ``powers`` names the columns to balance, with the power for their tempered shares; ``targets`` may give a column's
    shares outright. A missing category counts as an empty one. Documents without tokens have probability 0. Rows
    that repeat an id are taken or left together.
    """

    def category(column: str) -> F.Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    marked = docs.withColumn(CELL, F.to_json(F.array(*map(category, powers))))
    sizes = docs.groupBy(*(category(c).alias(c) for c in powers)).agg(F.coalesce(F.sum(tokens), F.lit(0)).alias("tokens"))
    cells = sizes.withColumn(CELL, F.to_json(F.array(*powers))).limit(MAX_CELLS + 1).toPandas()
    if len(cells) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of {', '.join(powers)}; use coarser categories")
    wanted = {c: (targets or {}).get(c) or tempered_shares(cells, c, power) for c, power in powers.items()}
    cells["probability"] = rake(cells, wanted, share)
    schema = f"`{CELL}` string, probability double"
    found = docs.sparkSession.createDataFrame(cells.sort_values(CELL)[[CELL, "probability"]], schema)
    unit = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 11) / F.lit(float(1 << 53))
    joined = marked.drop("probability").join(F.broadcast(found), CELL, "left").drop(CELL)
    return joined.withColumn("sampled", unit < F.col("probability"))


def content_topic(text: str) -> F.Column:
    """A coarse topic by what a text holds: a licence notice, a table, contact or account data, or prose."""
    text = F.coalesce(F.col(text), F.lit(""))
    return (
        F.when(text.rlike(r"(?i)\blicen[sc]ed?\b"), "notice")
        .when(text.contains(" | "), "table")
        .when(text.contains("@") | text.rlike("[0-9]{4}"), "record")
        .otherwise("prose")
    )


def word_count(text: str) -> F.Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


#: Large sources, languages and topics are damped, and half of all words are taken.
POWERS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
SHARE = 0.5


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its categories, its words, the probability of being taken and the decision."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    facts = docs.select("doc_id", "source", "lang", content_topic("text").alias("topic"), word_count("text").alias("n_tokens"))
    return sample_to_targets(staged(facts, "mixing-facts"), POWERS, SHARE)
