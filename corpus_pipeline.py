"""From raw documents to packed training sequences, one Parquet table per step.

Each step works on all documents that the one before it kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.llm.batches import bound_text_batches
from kindling.llm.encoding import read_vocabulary
from kindling.llm.exact_duplicates import group_exact_duplicates, text_digest
from kindling.llm.mixing import content_topic, sample_to_targets, word_count
from kindling.llm.near_duplicates import near_duplicate_components
from kindling.llm.packing import group_count, pack_texts
from kindling.llm.quality import trusted_ratio_weights, with_verdict
from kindling.sources.staging import staged

END_ID = 0
#: Large sources and languages are damped a little, and four fifths of the words are taken.
POWERS = {"source": 0.9, "lang": 0.9, "mixing topic": 1.0}
SHARE = 0.8


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; a missing text is empty and fails."""
    bound_text_batches(spark)
    weights = trusted_ratio_weights(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    # Carried as one column, a document's own columns cannot clash with those of a step.
    judged = with_verdict(docs.select(F.struct("*").alias("document"), "text"), weights)
    return judged.where("verdict.kept").select("document.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each text, the one with the smallest id. Missing texts count as empty, missing ids as the largest."""
    key = lambda digest: F.xxhash64("doc_id", digest).alias("key")
    groups = group_exact_duplicates(docs).groupBy(key("text_sha256"))
    found = groups.agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    # Written, so that Spark knows its size: a short list is broadcast, and with a long one both sides are shuffled.
    found = staged(found.where("not kept or rows > 1").select("key", "kept"), "repeated-texts")
    marked = docs.select(F.struct("*").alias("document"), key(text_digest("text"))).join(found, "key", "left")
    # Rows that share both their id and their text are the only ones that this leaves more than once.
    left = marked.where("kept is null").unionByName(marked.where("kept").dropDuplicates(["key"]))
    return left.select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates. Rows without words stay, and rows that share
    both their id and their text stay or go together."""
    bound_text_batches(spark)
    key = F.xxhash64("doc_id", "text").alias("key")
    found = near_duplicate_components(docs.select(key, "text"), id_column="key").select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    groups = staged(found.distinct().join(docs.select("doc_id", key).distinct(), "key").select("key", "component_id", order.alias("order")), "near-groups")
    first = groups.groupBy("component_id").agg(F.min("order").alias("first")).select(F.col("first.key").alias("key"))
    dropped = staged(groups.join(first, "key", "left_anti").select("key"), "near-copies")
    return docs.select(F.struct("*").alias("document"), key).join(dropped, "key", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target shares of all words."""
    facts = docs.select(
        F.struct("*").alias("document"), "doc_id", "source", "lang", content_topic("text").alias("mixing topic"), word_count("text").alias("n_tokens")
    )
    return sample_to_targets(facts, POWERS, SHARE).where("sampled").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document and their places in sequences of 2048 tokens."""
    bound_text_batches(spark)
    # Small files are read together, so that each task has enough documents to fill its sequences.
    return pack_texts(docs.coalesce(group_count(docs)), read_vocabulary(), END_ID)


STAGES = [
    ("quality rules", keep_good_text),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = staged(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
