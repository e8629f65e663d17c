"""Exact duplicates: which documents hold the same text, and which one of them stays.

Texts are equal when they are identical after each run of white space is replaced by one space. A few texts can
account for a large part of a corpus (error pages, empty documents), so the table is split by how frequent a text
is. A Misra-Gries summary, a fixed number of counters kept on every executor and merged, names all digests above
a share of the rows. Their exact counts and smallest ids are then computed and broadcast, and documents with such
a text are decided where they are read. Only the other documents are shuffled by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.sources.staging import staged

FREQUENT_SHARE = 0.001


def text_digest(text: str) -> F.Column:
    """SHA-256 in lower-case hexadecimal of the normalised text; a missing text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def group_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", frequent_share: float = FREQUENT_SHARE
) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The row with the smallest id stays, a missing id being the largest; of rows that repeat an id, one stays.
    ``frequent_share`` bounds the broadcast table: at most ``1 / frequent_share`` digests are in it. An empty
    table gives an empty result. Other columns are not read.
    """
    rows = staged(
        docs.select(
            F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), text_digest(text_column).alias("digest")
        ),
        "text-digests",
    )
    # Of equal rows the one that was read first stays; a struct compares field by field.
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first")
    frequent = rows.stat.freqItems(["digest"], frequent_share).select(F.explode("digest_freqItems").alias("digest"))
    # Written, since the summary may name other digests when it is made again, and both joins below need the same.
    counted = rows.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest").agg(first, F.count("*").alias("group_size"))
    winners = F.broadcast(staged(counted, "frequent-texts"))
    found = rows.join(winners, "digest", "left")
    common = found.where(F.col("group_size").isNotNull())
    others = rows.join(winners, "digest", "left_anti")
    rare = others.join(others.groupBy("digest").agg(first, F.count("*").alias("group_size")), "digest")
    return common.unionByName(rare).select(
        F.col("id").alias(id_column),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, the number of copies and the digest of its text."""
    return group_exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
