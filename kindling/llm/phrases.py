"""Collocations: phrases of two and three words that occur together far more often than their parts suggest.

Every word of a text begins a suffix, of which the first three words matter. Suffixes are dealt to tasks by their leading
words, so that all occurrences of a phrase meet in one place, and sorted there by multikey quicksort: the pointers to
them are split into those that are below, equal to and above a pivot word, and the equal ones go on with their next word.
The size of an equal part is the count of its phrase. A part that is too small for a candidate is given up at once.

A phrase of very frequent words only would fill one task. Such suffixes are counted where they are read and dealt out by
all three words. Words stand for themselves as 64-bit hashes until the result is named.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.llm.words import Words, chunks, mixed
from kindling.sources.staging import staged

LEAST, NESTED_PERCENT, TOP = 10, 50, 2000
WORD_SEPARATORS, PIECE_SEPARATORS = b" \t", b".,;:!?\n\v\f\r"
LONGEST = 3
#: Suffixes that one task should sort, and the most words that can count as very frequent.
GROUP_SUFFIXES, MOST_FREQUENT_WORDS = 1_000_000, 1_000_000
#: Parts of up to so many pointers are sorted as a whole.
SMALL_PART = 1 << 15
CHUNK_CHARS = 2_000_000
#: Stands for the end of a piece.
END = np.uint64(0)


def _keyed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words, np.ndarray]]:
    """The words of some neighbouring texts of one language, and a hash of each that differs between languages."""
    for batch in batches:
        langs, texts = np.array(batch.column(0).to_pylist(), dtype=object), np.array(batch.column(1).to_pylist(), dtype=object)
        for lang in sorted(set(langs)):
            salt = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
            chosen = texts[langs == lang]
            for part in chunks(chosen, CHUNK_CHARS):
                words = Words(chosen[part], WORD_SEPARATORS + PIECE_SEPARATORS)
                if len(words.starts):
                    yield lang, words, np.maximum(mixed(words.hashes(fold_case=True) ^ salt), 1)


def count_words(docs: DataFrame) -> DataFrame:
    """``key``, ``lang``, ``word`` and its number of occurrences ``f``, from ``lang`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, keys in _keyed_words(batches):
            found, first, times = np.unique(keys, return_index=True, return_counts=True)
            data = words.data.tobytes().lower()  # of bytes, which folds A-Z only
            spelled = [data[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            columns = [pa.array(found.view(np.int64)), pa.array([lang] * len(found)), pa.array(spelled), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "lang", "word", "f"])

    counted = docs.select("lang", "text").mapInArrow(count, "key long, lang string, word string, f long")
    return counted.groupBy("key", "lang", "word").agg(F.sum("f").alias("f"))


def _suffixes(words: Words, keys: np.ndarray) -> np.ndarray:
    """The next three words from each word on, END beyond the end of its piece: one column a suffix."""
    breaks = np.cumsum(np.isin(np.arange(256), list(PIECE_SEPARATORS))[words.data], dtype=np.int64)[words.starts]
    piece = breaks + np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    found = np.full((LONGEST, len(keys)), END)
    found[0] = keys
    for ahead in range(1, LONGEST):
        found[ahead, :-ahead] = np.where(piece[ahead:] == piece[:-ahead], keys[ahead:], END)
    return found


def count_equal_parts(suffixes: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of two words and more with their counts, from one column for each suffix.

    Parts that weigh less than ``least`` are given up. A phrase is a column that ends in END where it is shorter.
    """
    waiting = [(np.arange(suffixes.shape[1]), 0)]
    while waiting:
        part, depth = waiting.pop()
        if weights[part].sum() < least:
            continue
        if len(part) <= SMALL_PART:
            part = part[np.lexsort(suffixes[depth:, part][::-1])]
            ordered, weight = suffixes[:, part], weights[part]
            new = np.zeros(len(part), bool)
            new[0] = True
            for length in range(1, LONGEST + 1):
                new[1:] |= ordered[length - 1, 1:] != ordered[length - 1, :-1]
                if length > max(depth, 1):
                    first = np.flatnonzero(new)
                    total = np.add.reduceat(weight, first)
                    first, total = first[total >= least], total[total >= least]
                    phrases = ordered[:, first]
                    phrases[length:] = END
                    whole = phrases[length - 1] != END
                    yield phrases[:, whole], total[whole]
            continue
        words = suffixes[depth, part]
        pivot = words[len(words) // 2]
        equal = part[words == pivot]
        waiting += [(part[words < pivot], depth), (part[words > pivot], depth)]
        if pivot != END:
            if depth and (total := weights[equal].sum()) >= least:
                phrase = suffixes[:, equal[:1]].copy()
                phrase[depth + 1 :] = END
                yield phrase, np.array([total])
            if depth + 1 < LONGEST:
                waiting.append((equal, depth + 1))


def count_phrases(docs: DataFrame, words: DataFrame, least: int = LEAST) -> DataFrame:
    """``w1``, ``w2``, ``w3`` (0 for two words) and the count ``a`` of each phrase that occurs ``least`` times or more."""
    total = words.agg(F.sum("f")).first()[0] or 0
    groups = total // GROUP_SUFFIXES + 1
    # At most MOST_FREQUENT_WORDS rows, since each has more than that share of all occurrences.
    limit = max(GROUP_SUFFIXES // 4, total // MOST_FREQUENT_WORDS)
    frequent = np.array([r[0] for r in words.where(F.col("f") > limit).select("key").collect()], np.int64).view(np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found, keys in _keyed_words(batches):
            suffixes = _suffixes(found, keys)
            suffixes = suffixes[:, suffixes[1] != END]
            known = np.isin(suffixes[:2], frequent)
            both = known.all(axis=0)
            single = suffixes[:, ~both]
            place = mixed(single[0] ^ np.where(known[0, ~both], mixed(single[1]), END)) % np.uint64(groups)
            counted, times = np.unique(suffixes[:, both], axis=1, return_counts=True) if both.any() else (suffixes[:, :0], np.empty(0, np.int64))
            spread = mixed(counted[0] ^ mixed(counted[1] ^ mixed(counted[2]))) % np.uint64(groups) + np.uint64(groups)
            rows = np.concatenate([single, counted], axis=1)
            rows = np.concatenate([rows, np.concatenate([np.ones(single.shape[1], np.int64), times]).view(np.uint64)[None]])
            place = np.concatenate([place, spread]).astype(np.int64)
            order = np.argsort(place, kind="stable")
            rows, place = rows[:, order].T, place[order]
            begins = np.flatnonzero(np.diff(place, prepend=-1))
            # Weights are all 1 in the first groups and left out there.
            packed = [(rows[a:b] if place[a] >= groups else rows[a:b, :LONGEST]).tobytes() for a, b in zip(begins, [*begins[1:], len(place)])]
            yield pa.RecordBatch.from_arrays([pa.array(place[begins]), pa.array(packed, pa.binary())], ["place", "suffixes"])

    def sort(key: tuple, table: pa.Table) -> pa.Table:
        shared = key[0].as_py() >= groups
        rows = np.frombuffer(b"".join(x.as_buffer() for x in table["suffixes"]), np.uint64).reshape(-1, LONGEST + shared).T
        weights = rows[LONGEST].view(np.int64) if shared else np.ones(rows.shape[1], np.int64)
        found = list(count_equal_parts(np.ascontiguousarray(rows[:LONGEST]), weights, 1 if shared else least))
        phrases = np.concatenate([np.empty((LONGEST, 0), np.uint64), *(x for x, _ in found)], axis=1).view(np.int64)
        counts = np.concatenate([np.empty(0, np.int64), *(n for _, n in found)])
        return pa.table([*phrases, counts], ["w1", "w2", "w3", "a"])

    dealt = docs.select("lang", "text").mapInArrow(deal, "place long, suffixes binary")
    counts = dealt.groupBy("place").applyInArrow(sort, "w1 long, w2 long, w3 long, a long")
    return counts.groupBy("w1", "w2", "w3").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _score(whole: str, left: str, right: str) -> Column:
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    return F.call_function("div", F.lit(1_000_000) * exact(whole) * exact(whole), exact(left) * exact(right))


def collocations(docs: DataFrame, least: int = LEAST, nested_percent: int = NESTED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut and ``n`` all words of the language; the
    score is a million times ``a * a / (l * r)``. Phrases lie within a piece of text between punctuation marks or line
    breaks, and A-Z are read as a-z. Two words are left out where a phrase of three words around them occurs
    ``nested_percent`` as often. A missing text is empty and a missing language ``und``; repeated rows count each time.
    Other columns are not read.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = staged(count_words(docs), "word-counts")
    phrases = staged(count_phrases(docs, words, least), "phrase-counts")
    known = words.where(F.col("f") >= least)
    word = lambda n: known.select(F.col("key").alias(f"w{n}"), F.col("word").alias(f"word{n}"), F.col("f").alias(f"f{n}"))
    pairs, triples = phrases.where("w3 = 0").drop("w3"), phrases.where("w3 <> 0")
    pair = lambda first, second, name: pairs.select(F.col("w1").alias(first), F.col("w2").alias(second), F.col("a").alias(name))

    around = triples.select(F.inline(F.array(F.struct("w1", "w2", "a"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))))
    around = around.groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    alone = pairs.join(around, ["w1", "w2"], "left").where(100 * F.coalesce("longer", F.lit(0)) < nested_percent * F.col("a")).drop("longer")
    lang = known.select(F.col("key").alias("w1"), "lang")
    twos = alone.join(word(1), "w1").join(word(2), "w2").select("w1", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"))
    twos = twos.withColumn("score", _score("a", "l", "r"))
    threes = triples.join(pair("w1", "w2", "f12"), ["w1", "w2"]).join(pair("w2", "w3", "f23"), ["w2", "w3"])
    threes = threes.join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
    early, late = _score("a", "f1", "f23"), _score("a", "f12", "f3")
    threes = threes.withColumns({"early": early, "late": late}).select(
        "w1", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
        F.when(F.col("early") <= F.col("late"), F.col("f1")).otherwise(F.col("f12")).alias("l"),
        F.when(F.col("early") <= F.col("late"), F.col("f23")).otherwise(F.col("f3")).alias("r"),
        F.least("early", "late").alias("score"),
    )
    scored = twos.unionByName(threes).join(lang, "w1")
    order = "score DESC, a DESC, phrase"
    best = scored.select("*", F.expr(f"row_number() OVER (PARTITION BY lang ORDER BY {order})").alias("rank")).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
