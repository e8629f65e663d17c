"""Packing documents into sequences of a fixed number of tokens with little padding.

Documents longer than a sequence are cut into full ones and a rest. All pieces are then placed by the
sum-of-squares rule: a sequence that is still open has a gap, and each piece goes where the sum over all gaps of the
squared number of open sequences with that gap becomes smallest. This keeps gaps of many different sizes at hand,
so that later pieces fit exactly. The longest pieces go first, and a new sequence is opened only for a piece that
fits nowhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.llm.batches import return_freed_memory
from kindling.llm.encoding import encoder, read_vocabulary
from kindling.llm.words import chunks
from kindling.sources.staging import staged

CAPACITY = 2048
#: Pieces that one task packs together. Each such group leaves a few sequences with larger gaps.
GROUP_PIECES = 4000
#: Rows that a task hands over at a time, since each may hold the ids of a whole sequence.
ROWS_A_BATCH = 500

PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLACES = "sequence_id long, offset long"


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece. Ties go to the smallest gap. Every length is between 1 and
    ``capacity``."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, dtype=np.int64)
    gaps: list[int] = []
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        # A sequence that goes from gap g to g - length changes the sum of squares by 2 * (1 + counts[g - length] - counts[g]).
        change = 2 * (1 + counts[: capacity + 1 - length] - counts[length:])
        change[0] -= 1  # a full sequence is no longer open
        change[counts[length:] == 0] = np.iinfo(np.int64).max
        best = int(np.argmin(change))
        if counts[best + length]:
            counts[best + length] -= 1
            chosen = open_by_gap[best + length].pop()
        else:
            chosen = len(gaps)
            gaps.append(capacity)
        sequence[i], offset[i] = chosen, capacity - gaps[chosen]
        gaps[chosen] -= length
        if gaps[chosen]:
            open_by_gap[gaps[chosen]].append(chosen)
            counts[gaps[chosen]] += 1
    return sequence, offset


def _cutter(vocabulary: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of ids and texts into batches of PIECES."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            return_freed_memory()
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in chunks(texts):
                rows = [
                    (doc_id, at // capacity, at, min(capacity, len(ids) // 4 - at), ids[4 * at : 4 * (at + capacity)])
                    for doc_id, encoded in zip(doc_ids[part], encoder(vocabulary).encode(texts[part]))
                    for ids in [encoded + end]
                    for at in range(0, len(ids) // 4, capacity)
                ]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return cut


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The token ids of every text with ``end_id`` after them, cut where they exceed ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit). A missing text is an empty one. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return texts.mapInArrow(_cutter(vocabulary, end_id, capacity), PIECES)


def pack_sequences(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each is in and its ``offset`` there.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; its other columns are carried along, so leave out those
    that are not needed. A full piece is a sequence of its own. The others are dealt to ``groups`` groups in turn, and each
    group is packed by itself, so ``pieces`` should be read from a table. Sequence ids are unique but have gaps; those of full pieces
    begin at ``groups << 32``.
    """

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        sequence, offset = place_by_squares(rows["length"].to_numpy(), capacity)
        rows = rows.append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence))
        return rows.append_column("offset", pa.array(offset)).select([*pieces_columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    pieces_columns, group = pieces.columns, F.monotonically_increasing_id() % groups
    rest = pieces.where(F.col("length") < capacity).withColumn("packing group", group)
    placed = rest.groupBy("packing group").applyInArrow(pack, f"{schema}, sequence_id long, offset long")
    own_sequence = F.monotonically_increasing_id() + F.lit(groups << 32)
    full = pieces.where(F.col("length") == capacity).withColumns({"sequence_id": own_sequence, "offset": F.lit(0).cast("long")})
    return placed.unionByName(full)


def _neighbour_packer(capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives the pieces of one task their places, GROUP_PIECES or more at a time."""

    def numbered(rows: pa.Table, sequence: np.ndarray, offset: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = rows.append_column("sequence_id", pa.array(sequence, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))
        for first in range(0, len(rows), ROWS_A_BATCH):
            yield from rows[first : first + ROWS_A_BATCH].combine_chunks().to_batches()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            full = rows["length"].to_numpy() == capacity
            yield from numbered(rows.filter(full), number + np.arange(full.sum()), np.zeros(full.sum()))
            number += int(full.sum())
            rest = rows.filter(~full)
            waiting = pa.concat_tables([waiting, rest]) if waiting else rest
            # As many stay behind, so that the last group is no smaller than the others.
            while len(waiting) >= 2 * GROUP_PIECES:
                sequence, offset = place_by_squares(waiting["length"][:GROUP_PIECES].to_numpy(), capacity)
                yield from numbered(waiting[:GROUP_PIECES], number + sequence, offset)
                number, waiting = number + int(sequence.max()) + 1, waiting[GROUP_PIECES:]
        if waiting:
            sequence, offset = place_by_squares(waiting["length"].to_numpy(), capacity)
            yield from numbered(waiting, number + sequence, offset)

    return pack


def pack_neighbours(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, as ``pack_sequences`` gives them, but packed with those next to them.

    Each task packs GROUP_PIECES or more of its pieces at a time, as they come, so their token ids are neither shuffled
    nor stored before. Tasks should have at least as many pieces, since each leaves a few sequences with larger gaps.
    """
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return pieces.mapInArrow(_neighbour_packer(capacity), f"{schema}, {PLACES}")


def pack_texts(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``pack_neighbours`` of the ``token_pieces`` of ``docs``, both done by the same Python worker.

    One after the other, each task would need two workers, and all token ids would pass through the executor between them.
    """
    cut, pack = _cutter(vocabulary, end_id, capacity), _neighbour_packer(capacity)
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return texts.mapInArrow(lambda batches: pack(cut(batches)), f"{PIECES}, {PLACES}")


def group_count(docs: DataFrame) -> int:
    """How many groups to pack ``docs`` in: one for about GROUP_PIECES documents, each of which has at most one piece
    that is not full."""
    return docs.count() // GROUP_PIECES + 1


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(docs, read_vocabulary(vocabulary_path), end_id=0)
    pieces = staged(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    placed = pack_sequences(pieces, group_count(docs))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
