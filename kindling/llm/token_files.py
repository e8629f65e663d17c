"""Tokenised documents as files: one array of token ids per segment, and where each document ends in it.

A table of token files is a Parquet folder whose rows are segments. A segment holds the ids of some neighbouring
documents back to back (``tokens``, little-endian, two bytes an id where the vocabulary allows) and the ends of
these documents in Elias-Fano form. That takes about two bits plus the logarithm of the mean length for each
document, and finds any document's offset without a table of 64-bit numbers. Spark's writer commits the files, so a
lost executor leaves no partial ones, and any store that Spark reads can hold them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindling.llm.encoding import encoder, read_vocabulary
from kindling.sources.staging import staging_path

SEGMENT_TOKENS = 1 << 18
#: Every so many documents, the place of a document's bit is stored.
SAMPLED = 64

SEGMENT = (
    "shard int, first_token long, doc_ids array<long>, n_tokens long, width int, tokens binary, "
    "low_bits int, low binary, high binary, samples binary"
)


class EliasFano:
    """A rising sequence of whole numbers in near-minimal space, with access to any one of them.

    Each number's lowest ``low_bits`` bits are stored as they are. The rest is a bit vector in which number i sets
    the bit at ``i + (value >> low_bits)``; ``samples`` has the place of every SAMPLED-th set bit.
    """

    def __init__(self, low_bits: int, low: bytes, high: bytes, samples: bytes) -> None:
        self.low_bits, self.low, self.high, self.samples = low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, dtype=np.uint8)
        high[places] = 1
        packed = (np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes() for bits in (low, high))
        return cls(low_bits, *packed, places[::SAMPLED].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """Number i, from the nearest sample onwards."""
        place = int(np.frombuffer(self.samples, "<u4")[i // SAMPLED])
        high = np.frombuffer(self.high, np.uint8)
        left, byte = i % SAMPLED, place // 8
        window = np.unpackbits(high[byte : byte + 1], bitorder="little")[place % 8 :]
        while (ones := int(window.sum())) <= left:
            left, byte = left - ones, byte + 1
            place, window = byte * 8, np.unpackbits(high[byte : byte + 1], bitorder="little")
        place += int(np.flatnonzero(window)[left])
        first = i * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[first // 8 : (first + self.low_bits + 7) // 8], bitorder="little")
        low = int((bits[first % 8 : first % 8 + self.low_bits].astype(np.int64) << np.arange(self.low_bits)).sum())
        return (place - i) << self.low_bits | low

    def values(self, count: int) -> np.ndarray:
        """The first ``count`` numbers, which is the length of the sequence."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:count]
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=count * self.low_bits, bitorder="little")
        low = (low.reshape(count, self.low_bits).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return (places - np.arange(count)) << self.low_bits | low


def _segment(shard: int, first_token: int, doc_ids: list, ids: list[bytes], width: int) -> dict:
    ends = EliasFano.of(np.cumsum([len(x) // 4 for x in ids], dtype=np.int64))
    tokens = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}")
    return {
        "shard": shard, "first_token": first_token, "doc_ids": doc_ids, "n_tokens": len(tokens), "width": width,
        "tokens": tokens.tobytes(), "low_bits": ends.low_bits, "low": ends.low, "high": ends.high, "samples": ends.samples,
    }


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text, put ``end_id`` after it, and write the ids to ``path`` in ascending order of the ids.

    A missing text is encoded as an empty one, so that its document has the end token alone. Documents without an
    id come first; rows that repeat an id follow each other in the order of their texts. ``vocabulary`` is the
    content of a tokenizers file. Other columns are not read. An empty table writes no segment.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, size, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []
        tool = encoder(vocabulary)
        width = 2 if max(end_id, tool.tokenizer.get_vocab_size() - 1) < 1 << 16 else 4
        schema = pa.schema(
            [("shard", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.int64()),
             ("width", pa.int32()), ("tokens", pa.binary()), ("low_bits", pa.int32()), ("low", pa.binary()),
             ("high", pa.binary()), ("samples", pa.binary())]
        )
        for batch in batches:
            for doc_id, encoded in zip(batch.column(0).to_pylist(), tool.encode(batch.column(1).to_pylist())):
                doc_ids.append(doc_id)
                ids.append(encoded + end)
                size += len(encoded) // 4 + 1
                if size >= SEGMENT_TOKENS:
                    yield pa.RecordBatch.from_pylist([_segment(shard, first, doc_ids, ids, width)], schema)
                    first, size, doc_ids, ids = first + size, 0, [], []
        if ids:
            yield pa.RecordBatch.from_pylist([_segment(shard, first, doc_ids, ids, width)], schema)

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(segments, SEGMENT).write.option("compression", "zstd").parquet(path)


def documents_in(segment: dict) -> Iterable[tuple[int | None, int, bytes]]:
    """Each document of a segment: its id, the place of its first token in the segment, and its ids (four bytes each)."""
    count = len(segment["doc_ids"])
    ends = EliasFano(segment["low_bits"], segment["low"], segment["high"], segment["samples"]).values(count)
    ids = np.frombuffer(segment["tokens"], f"<u{segment['width']}").astype("<u4").tobytes()
    begins = [0, *ends[:-1].tolist()]
    return ((doc_id, a, ids[4 * a : 4 * b]) for doc_id, a, b in zip(segment["doc_ids"], begins, ends.tolist()))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Each document in the files at ``path``: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit numbers."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    # One row for each task that wrote files.
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                rows = [
                    (doc_id, segment["before"] + segment["first_token"] + begin, len(ids) // 4, crc32(ids))
                    for doc_id, begin, ids in documents_in(segment)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    joined = segments.join(F.broadcast(shards), "shard")
    return joined.mapInArrow(index, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_index(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write all documents as token files, with id 2 after each, and list what the files hold."""
    path = staging_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, read_vocabulary(vocabulary_path), end_id=2)
    return read_token_index(spark, path)
