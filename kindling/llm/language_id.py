"""Language of whole texts by prediction by partial matching.

For each language, a tree of byte contexts is counted over labelled texts: which byte follows the last one, two or
three. The probability of a byte is taken from the longest context that has been seen, and each context passes an
escape probability on to the next shorter one. With the counts frozen, every sequence of four bytes has a fixed code
length in each language. A text's code length is the sum over all of its bytes, and the language that needs the
fewest bits wins.

All byte values count, so that languages of any script can be told apart; only A-Z are folded to a-z.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.llm.words import chunks

ORDER = 3
#: Labelled documents to learn from, for each language at most.
LEARNED_DOCUMENTS = 3_000
UNKNOWN = "und"

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32


def _folded_bytes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each with a space before and after it, and where each text ends."""
    raw = [b" " + (text or "").encode("utf-8", "surrogatepass") + b" " for text in texts]
    return _FOLDED[np.frombuffer(b"".join(raw), dtype=np.uint8)], np.cumsum([len(x) for x in raw], dtype=np.int64)


def _codes(data: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER ones before it as one number; before the first one lies byte 0."""
    codes = np.zeros(len(data), dtype=np.uint32)
    for back in range(ORDER + 1):
        codes[back:] |= data[: len(data) - back].astype(np.uint32) << np.uint32(8 * back)
    return codes


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 for those not in the sorted ``keys``."""
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], 0)


class ContextCounts:
    """How often each byte followed each context in one language; only what occurred takes up memory."""

    def __init__(self, codes: np.ndarray, times: np.ndarray) -> None:
        self.orders = []
        for order in range(ORDER + 1):
            seen, place = np.unique(codes & np.uint32(256 ** (order + 1) - 1), return_inverse=True)
            counts = np.bincount(place, weights=times)
            contexts, place, kinds = np.unique(seen >> np.uint32(8), return_inverse=True, return_counts=True)
            self.orders.append((seen, counts, contexts, np.bincount(place, weights=counts), kinds))

    def code_lengths(self, codes: np.ndarray) -> np.ndarray:
        """Natural-log code length of the last byte of each code after the ones before it.

        A context with n observations of d different bytes gives a seen byte c / (n + d) and passes d / (n + d) on to
        the context without its first position (escape method C, blended over all orders); an unseen context passes
        everything on. Below the empty context all bytes are equally likely.
        """
        chances = np.full(len(codes), 1 / 256)
        for order, (seen, counts, contexts, totals, kinds) in enumerate(self.orders):
            own = codes & np.uint32(256 ** (order + 1) - 1)
            d = _looked_up(contexts, kinds, own >> np.uint32(8))
            total = _looked_up(contexts, totals, own >> np.uint32(8)) + d
            chances = np.where(total > 0, (_looked_up(seen, counts, own) + d * chances) / np.maximum(total, 1), chances)
        return -np.log(chances)


class LanguageModel:
    """Frozen counts of each of ``languages``."""

    def __init__(self, languages: list[str], counts: list[ContextCounts]) -> None:
        self.languages, self.counts = languages, counts

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its posterior probability, all languages being equally likely before.

        A missing text, or one without a letter, is UNKNOWN with probability 0.
        """
        names, scores = [], [np.empty(0)]
        for part in chunks(texts):
            data, ends = _folded_bytes(texts[part])
            begins = np.concatenate([[0], ends[:-1]])
            places, codes = pd.factorize(_codes(data))
            bits = np.stack([np.add.reduceat(own.code_lengths(codes)[places], begins) for own in self.counts], axis=1)
            best = bits.argmin(axis=1)
            odds = np.exp(np.minimum(bits.min(axis=1, keepdims=True) - bits, 0)).sum(axis=1)
            known = np.array([any(map(str.isalpha, text or "")) for text in texts[part]])
            names += [self.languages[i] if k else UNKNOWN for i, k in zip(best, known)]
            scores.append(np.where(known, 1 / odds, 0.0))
        return names, np.concatenate(scores)


def learn_languages(
    docs: DataFrame, learned: int = LEARNED_DOCUMENTS, text_column: str = "text", lang_column: str = "lang", id_column: str | None = None
) -> LanguageModel | None:
    """Count contexts over labelled documents; None if there are none.

    Rows without a label or a text are left out. Of a language with more than ``learned`` documents, about that many
    are chosen by a hash of the text and, where ``id_column`` names one, of the id; one at least.
    """
    unit = F.shiftrightunsigned(F.xxhash64(*([id_column] if id_column else []), text_column), 11) / F.lit(float(1 << 53))
    labelled = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"), unit.alias("unit"))
    labelled = labelled.where("text is not null and lang is not null")
    found = labelled.groupBy("lang").agg(F.count("*").alias("documents"), F.min("unit").alias("least")).collect()
    sizes = {row["lang"]: (row["documents"], row["least"]) for row in found}
    if not sizes:
        return None
    languages = sorted(sizes)
    shares = F.create_map(*(F.lit(x) for name, (size, least) in sizes.items() for x in (name, max(least, min(1.0, learned / size)))))
    chosen = labelled.where(F.col("unit") <= shares[F.col("lang")]).select("text", "lang")

    def count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, names = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist())
            for name in set(names.tolist()):
                own = [texts[i] for i in np.flatnonzero(names == name)]
                codes, times = np.unique(_codes(_folded_bytes(own)[0]), return_counts=True)
                columns = [pa.array([languages.index(name)] * len(codes), pa.int32()), pa.array(codes, pa.int64()), pa.array(times, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["language", "code", "n"])

    counted = chosen.mapInArrow(count_codes, "language int, code long, n long").groupBy("language", "code").agg(F.sum("n").alias("n")).toPandas()
    # A language of which no document was chosen has no counts, and so no say.
    found = [(languages[i], ContextCounts(own["code"].to_numpy().astype(np.uint32), own["n"].to_numpy())) for i, own in counted.groupby("language")]
    return LanguageModel([name for name, _ in found], [counts for _, counts in found]) if found else None


def with_language(docs: DataFrame, model: LanguageModel | None, text_column: str = "text", column: str = "language") -> DataFrame:
    """``docs`` with a struct ``column`` of ``lang_pred`` and ``score``; an existing one is replaced.

    Without a model every text is UNKNOWN.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = shared.value.predict(texts.tolist()) if shared.value else ([UNKNOWN] * len(texts), 0.0)
            yield pd.DataFrame({"lang_pred": names, "score": scores}, index=texts.index)

    return docs.withColumn(column, F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()(text_column))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document. A quarter of the ids, chosen by checksum, is held out of learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out), id_column="doc_id")
    found = with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "language.lang_pred", "language.score")
