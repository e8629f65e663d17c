"""How filters interact: what each of them removes, and what it loses, in every order they could be applied in.

A document is described by the set of filters that it fails, a bit mask. For each mask there is one wide integer, whose
fields say what happens to such a document at every step of every order: whether it is still kept, removed there, or
had been removed before although it fails this filter too. The sum of these integers over the documents of a part holds
all counts at once. A field has 64 bits, which no number of documents overflows, so fields never run into each other.

Documents are counted by mask before anything is added up: a part has at most 128 such rows, however large it is.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.sources.staging import staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FIELD_BYTES = 8
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """The conditions under which a whole text fails: A too short, B repetitive, C many capitals, D markup signs."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask``, ``good``, ``toxic`` and ``n``, the number of such documents.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``, ``quality`` and ``toxic``; other columns are
    not read. The part is the language, or an empty string where that is missing. A missing text is an empty one. Bit 0
    of the mask stands for filter A and so on; E fails each document whose text one with a smaller id has too. Of rows
    with one text that also share their id, or have none, all but one fail it. A document that has several labels is good
    or toxic if any of them says so; one without labels is neither.
    """
    failures = text_failures(F.col("text")).values()
    mask = sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures)), F.lit(0))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    facts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"), digest.alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flag = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    facts = staged(facts.join(marks, "doc_id", "left").select("doc_id", "digest", "part", "mask", flag("good"), flag("toxic")), "filter-facts")

    # Every document counts as a repetition first; then the first of each text is moved to where it belongs.
    group, repeats = ["part", "mask", "good", "toxic"], 1 << len(failures)
    everything = facts.groupBy(group).agg(F.count("*").alias("n")).withColumn("mask", F.col("mask") + repeats)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *group)
    first = facts.groupBy("digest").agg(F.min(order).alias("first")).groupBy(*[F.col(f"first.{c}").alias(c) for c in group]).agg(F.count("*").alias("n"))
    moves = F.inline(F.array(F.struct("mask", "n"), F.struct((F.col("mask") + repeats).alias("mask"), (-F.col("n")).alias("n"))))
    moved = first.select("part", "good", "toxic", moves).select(*group, "n")
    return everything.unionByName(moved).groupBy(group).agg(F.sum("n").alias("n")).where("n > 0")


def wide_counters(filters: str) -> tuple[list[tuple[str, int]], list[int]]:
    """All steps, as order and place, and for each mask the integer that holds its outcome at every one of them."""
    orders = ["".join(order) for order in permutations(filters)]
    steps = [(order, place) for order in orders for place in range(len(filters))]
    bits = {name: 1 << place for place, name in enumerate(filters)}
    wide = []
    for mask in range(1 << len(filters)):
        fields = np.zeros((len(steps), len(OUTCOMES)), dtype="<i8")
        for row, (order, place) in enumerate(steps):
            fails, failed_before = bool(mask & bits[order[place]]), any(mask & bits[name] for name in order[:place])
            fields[row] = not (fails or failed_before), fails and not failed_before, fails and failed_before, mask == bits[order[place]]
        wide.append(int.from_bytes(fields.tobytes(), "little"))
    return steps, wide


def audit_filters(masks: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter does at each place of each order, for every part of ``masks`` (as from ``failure_masks``).

    ``kept`` documents are left after the step, ``removed`` ones go there, ``redundant`` ones fail the filter but went
    before, and ``unique_fails`` fail no other. ``good_lost`` and ``toxic_lost`` are among the removed. ``shapley`` is what
    the filter removes in all orders together. No rows for an empty table.
    """

    def unpack(rows: pd.DataFrame) -> pd.DataFrame:
        steps, wide = wide_counters(filters)

        def total(chosen: pd.DataFrame) -> np.ndarray:
            packed = sum(int(n) * wide[mask] for mask, n in zip(chosen["mask"], chosen["n"]))
            size = len(steps) * len(OUTCOMES) * FIELD_BYTES
            return np.frombuffer(packed.to_bytes(size, "little"), dtype="<i8").reshape(len(steps), len(OUTCOMES))

        found = pd.DataFrame(total(rows), columns=OUTCOMES)
        found["good_lost"], found["toxic_lost"] = total(rows[rows["good"]])[:, 1], total(rows[rows["toxic"]])[:, 1]
        found["filter_order"], found["step"] = zip(*((order, place + 1) for order, place in steps))
        found["shapley"] = found["removed"].groupby([order[place] for order, place in steps]).transform("sum")
        return found.assign(part=rows["part"].iloc[0])[[field.split()[0] for field in SCHEMA.split(", ")]]

    return masks.groupBy("part").applyInPandas(unpack, SCHEMA)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters would interact on the documents of every language."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return audit_filters(failure_masks(read("documents"), read("labels")))
