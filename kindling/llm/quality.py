"""Which documents are good enough to train on.

Simple rules reject texts that are very short or mostly repeat themselves. A language-model-free classifier then
compares how likely a text's byte n-grams are under two multinomials: one counted over trusted documents, one over
the whole corpus. The log-likelihood ratio is divided by the number of n-grams, so that long and short texts
compare, and every text below a fixed threshold is rejected. N-grams are hashed into a table of fixed size; the
counts come from all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.llm.words import WHITE_SPACE, Words, chunks, mixed, window_hashes

GRAM_BYTES = 4
BUCKETS = 1 << 16
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents whose ratio, in nats per n-gram, lies below this are rejected.
MIN_RATIO = -0.3
#: Labelled documents that the trusted counts are taken from, at most.
TRUSTED_DOCUMENTS = 20_000

VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, kept boolean"
)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def text_facts(texts: Sequence[str | None]) -> dict[str, np.ndarray]:
    """For each text: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one) and ``n_repeat_words`` (words in three-word windows that the text has twice or
    more). A missing text has none of these."""
    found: dict[str, list[np.ndarray]] = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    for part in chunks(texts):
        words = Words(texts[part])
        n_words = np.diff(words.bounds)
        found["n_words"].append(n_words)
        begins = np.cumsum([0, *(len((text or "").encode("utf-8", "surrogatepass")) + 1 for text in texts[part])])
        solid = np.ones(256, dtype=bool)
        solid[list(WHITE_SPACE)] = False
        for name, table in (("word_chars", _STARTS_CHARACTER & solid), ("n_symbols", _IS_SYMBOL)):
            sums = np.concatenate([[0], np.cumsum(table[words.data], dtype=np.int64)])
            found[name].append(sums[begins[1:]] - sums[begins[:-1]])
        lines = [[x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")] for text in texts[part]]
        found["n_dup_lines"].append(np.array([len(x) - len(set(x)) for x in lines], dtype=np.int64))
        found["n_repeat_words"].append(_repeated_words(words, n_words))
    return {name: np.concatenate([*arrays, np.empty(0, np.int64)]) for name, arrays in found.items()}


def _repeated_words(words: Words, n_words: np.ndarray) -> np.ndarray:
    text_of_word = np.repeat(np.arange(len(n_words)), n_words)
    windows = window_hashes(words.hashes(), 3)
    inside = np.flatnonzero(text_of_word[: len(windows)] == text_of_word[len(text_of_word) - len(windows) :])
    keys = windows[inside] ^ mixed(text_of_word[inside].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(text_of_word) + 1, dtype=bool)
    for i in range(3):
        covered[inside[twice] + i] = True
    return np.bincount(text_of_word[covered[:-1]], minlength=len(n_words))


def _gram_buckets(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte n-gram, and the number of n-grams of each text. N-grams do not span texts."""
    raw = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b"".join(raw), dtype=np.uint8).astype(np.uint32)
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    size = max(0, len(data) - GRAM_BYTES + 1)
    grams = np.zeros(size, dtype=np.uint32)
    for i in range(GRAM_BYTES):
        grams = grams << np.uint32(8) | data[i : i + size]
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    counts = np.maximum(lengths - GRAM_BYTES + 1, 0)
    begins = np.cumsum(lengths) - lengths
    left = np.repeat(begins + counts, counts) - np.repeat(np.cumsum(counts), counts) + np.arange(counts.sum())
    return buckets[left], counts


def gram_ratio_weights(docs: DataFrame, trusted: str = "trusted", text_column: str = "text") -> np.ndarray:
    """For each bucket, the logarithm of its share among trusted documents over its share among all.

    ``trusted`` is a boolean column, missing for false. All documents are counted, with one added to each bucket. Without trusted text, all weights are 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            texts, marks = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in chunks(texts):
                buckets, counts = _gram_buckets(texts[part])
                total[0] += np.bincount(buckets, minlength=BUCKETS)
                chosen = np.repeat(np.array([bool(x) for x in marks[part]]), counts)
                total[1] += np.bincount(buckets[chosen], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n_all": total[0], "n_trusted": total[1]})

    counted = docs.select(text_column, trusted).mapInArrow(count, "bucket long, n_all long, n_trusted long")
    rows = counted.groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_trusted").alias("n_trusted")).toPandas()
    everything, good = np.ones(BUCKETS), np.ones(BUCKETS)
    everything[rows["bucket"]] += rows["n_all"]
    good[rows["bucket"]] += rows["n_trusted"]
    if not rows["n_trusted"].sum():
        return np.zeros(BUCKETS)
    return np.log(good / good.sum()) - np.log(everything / everything.sum())


def with_verdict(
    docs: DataFrame, weights: np.ndarray, min_ratio: float = MIN_RATIO, text_column: str = "text", column: str = "verdict"
) -> DataFrame:
    """``docs`` with a struct ``column`` that holds what was measured, and whether the document is kept.

    A text fails the simple rules (``base_failed``) with fewer than MIN_WORDS words, or when more than
    MAX_REPEATED_PERCENT of its words lie in repeated three-word windows. Others are kept if the mean weight of their
    n-grams (``ratio``, 0 without any) reaches ``min_ratio``. A missing text has no words. An existing column of that
    name is replaced.
    """

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = pd.DataFrame(text_facts(texts.tolist()))
            ratios = [np.empty(0)]
            for part in chunks(texts):
                buckets, counts = _gram_buckets(texts.iloc[part].tolist())
                sums, ends = np.concatenate([[0.0], np.cumsum(weights[buckets])]), np.cumsum(counts)
                ratios.append((sums[ends] - sums[ends - counts]) / np.maximum(counts, 1))
            repeated = 100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]
            found["base_failed"] = (found["n_words"] < MIN_WORDS) | repeated
            found["ratio"] = np.concatenate(ratios)
            yield found.assign(kept=~found["base_failed"] & (found["ratio"] >= min_ratio))

    # Taken as not deterministic, so that a filter on the result does not run it a second time.
    return docs.withColumn(column, F.pandas_udf(judge, VERDICT).asNondeterministic()(text_column))


def trusted_ratio_weights(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights from ``docs`` with up to TRUSTED_DOCUMENTS of those that ``labels`` gives quality 1 as trusted text.
    The sample is by a hash of the ids."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS).withColumn("trusted", F.lit(True))
    return gram_ratio_weights(docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    weights = trusted_ratio_weights(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    verdicts = with_verdict(docs.select("doc_id", "text"), weights).select("doc_id", "verdict.*")
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )
