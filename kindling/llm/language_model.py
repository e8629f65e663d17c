"""How probable a text is under a language model that is trained on the corpus.

The model is a maximum-entropy model with a class-factored softmax: the chance of a word is the chance of its class,
given the words before it, times the chance of the word in its class, given the same. The most frequent words are
classes of their own, the others share classes by their hash. Both parts are softmaxes over two halves, again and again,
until one class or one word is left, so a token needs a few weights for each halving instead of one for each word.
What speaks for a half is its share of the training words and a weight for each feature of the history: the word before
(n-gram), the one before that (skip) and the two together. Histories are words by their hash, not classes.

Training is distributed in two ways. For the class part, every task sums gradients over its texts, and the summed
update goes to all tasks. For the part inside classes, tokens are shuffled by class, and each class has its own weights,
as many as its tokens need. These weights and the word counts thus grow with the corpus and never meet in one place.
A word that is no class of its own makes up less than one in K of all tokens, with K growing with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.llm.batches import bound_text_batches
from kindling.llm.words import Words, chunks, mixed
from kindling.sources.staging import staged

END_WORD = np.int64(-1)
BLOCK_CHARS = 3_000_000
#: Rounds of updates, the part of a full Newton step that each takes, and the pull of rare features towards zero.
ROUNDS, STEP, PULL = 2, 0.5, 1.0
#: Weights of the class part, as a power of two; they are sent in slices.
CLASS_BITS, SLICES = 18, 16
#: Weights inside classes, for each token that a halving is about; features share them by their hash.
WEIGHTS_A_TOKEN = 4
#: Tasks whose gradients are summed at a time.
SUMMED = 64
#: What every word that occurred gives up for words that did not, as a part of one occurrence.
DISCOUNT = 0.75

BLOCK = "block long, doc_ids array<long>, held_out array<boolean>, ends array<int>, tokens binary, words binary, trained binary, learned long"
MEMBERS = "class long, block long, docs binary, words binary, last binary, skipped binary, learned binary"
PARTS = "block long, docs binary, known binary, logs binary, scores binary, distinct long"
TOTALS = "place int, doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double, distinct long"


def _packed(values: np.ndarray) -> bytes:
    return len(values).to_bytes(4, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    size = int.from_bytes(data[:4], "little") * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data[4:], size, "zstd", asbytes=True), kind)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring documents as one row: their distinct words, and the tokens as places in that list."""
    number = TaskContext.get().partitionId() << 32
    kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), *[pa.binary()] * 3, pa.int64())
    for batch in batches:
        ids, texts, held_out = (column.to_pylist() for column in batch.columns)
        for part in chunks(texts, BLOCK_CHARS):
            words = Words(texts[part])
            lengths = np.diff(words.bounds) + 1
            ends = np.cumsum(lengths)
            hashes = np.full(ends[-1], END_WORD)
            inside = np.ones(len(hashes), dtype=bool)
            inside[ends - 1] = False
            hashes[inside] = words.hashes(fold_case=True).astype(np.int64)
            tokens, distinct = pd.factorize(hashes)
            learned = np.repeat([not x for x in held_out[part]], lengths)
            trained = np.bincount(tokens[learned], minlength=len(distinct)).astype("<i4")
            row = (number, ids[part], held_out[part], ends, _packed_numbers(tokens), _packed(distinct), _packed(trained), learned.sum())
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], BLOCK.replace(",", "").split()[::2])
            number += 1


def _packed_numbers(values: np.ndarray) -> bytes:
    """Whole numbers, all low bytes first. The high ones are mostly zero and take next to no room then."""
    return _packed(np.ascontiguousarray(values.astype("<i4").view(np.uint8).reshape(-1, 4).T).ravel().view("<i4"))


def _unpacked_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(_unpacked(data, "<i4").view(np.uint8).reshape(4, -1).T).ravel().view("<i4")


class _Block:
    """The tokens of one block, ordered by class: their document, whether they are trained on, and their history."""

    def __init__(self, row: dict, own_class: np.ndarray) -> None:
        words, tokens = _unpacked(row["words"], "<i8"), _unpacked_numbers(row["tokens"])
        lengths = np.diff(row["ends"], prepend=0)
        self.classes = word_classes(words, own_class)[tokens]
        self.words = words[tokens]
        self.docs = np.repeat(np.arange(len(lengths), dtype="<i4"), lengths)
        self.learned = np.repeat(~np.array(row["held_out"], dtype=bool), lengths)
        place = np.arange(len(tokens)) - np.repeat(row["ends"] - lengths, lengths)
        short = (mixed(words.view(np.uint64)) >> np.uint64(32)).astype("<u4")[tokens]
        # Before a document's first word stands a mark.
        self.last, self.skipped = (np.where(place >= back, np.roll(short, back), 0).astype("<u4") for back in (1, 2))
        # Small types are sorted much faster.
        order = np.argsort(self.classes.astype(np.min_scalar_type(2 * len(own_class))), kind="stable")
        for name, values in vars(self).items():
            setattr(self, name, values[order])


def word_classes(words: np.ndarray, own_class: np.ndarray) -> np.ndarray:
    """``own_class`` is sorted, and its length K is a power of two. Its words have the classes up to K, others K to 2 K."""
    places = np.searchsorted(own_class, words) % len(own_class)
    return np.where(own_class[places] == words, places, len(own_class) + (words & (len(own_class) - 1)))


def features(last: np.ndarray, skipped: np.ndarray) -> np.ndarray:
    return np.stack([last, skipped * np.uint32(0x9E3779B1) + np.uint32(1), (last ^ (skipped >> np.uint32(7))) * np.uint32(0xC2B2AE35) + skipped])


def halvings(leaves: np.ndarray, masses: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each halving on the way to ``leaves``: its number, the half that was taken, the log odds of the second half
    by ``masses``, which has one number above zero for each of 2**n leaves, and the room of each number among ``size`` weights."""
    depth = len(masses).bit_length() - 1
    for level in range(depth):
        halves = masses.reshape(2 << level, -1).sum(axis=1)
        node, both = leaves >> (depth - level), halves[::2] + halves[1::2]
        room = np.concatenate([np.zeros(1 << level), 1 + (size - len(both)) * (both / both.sum())]).astype(np.int64)
        yield node + (1 << level), (leaves >> (depth - level - 1)) & 1, np.log(halves[1::2] / halves[::2])[node], room


def weight_places(history: np.ndarray, nodes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Where the weights of each feature for a halving are. Those of one node are neighbours, as many as its ``room``, so with
    tokens in the order of their nodes they stay in the processor's cache."""
    places = history ^ (nodes.astype(np.uint32) * np.uint32(0x27D4EB2F))
    places *= np.uint32(0x85EBCA6B)
    places = places.astype(np.intp)
    places *= room[nodes]
    places >>= 32
    places += (np.cumsum(room) - room)[nodes]
    return places


def weight_sums(weights: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What the features of each token say together."""
    first, second, third = weights.take(places)
    return first + second + third


def gradient(places: np.ndarray, took: np.ndarray, odds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The slope of the log likelihood for each weight, and how fast it changes."""
    chance, every = 1 / (1 + np.exp(-odds)), places.ravel()
    return tuple(np.bincount(every, np.tile(x, len(places)), size) for x in (took - chance, chance * (1 - chance)))


def log_chance(took: np.ndarray, odds: np.ndarray) -> np.ndarray:
    against = np.where(took == 1, -odds, odds)
    return -np.maximum(against, 0) - np.log1p(np.exp(-np.abs(against)))


def train_classes(blocks: DataFrame, own_class: np.ndarray, masses: np.ndarray) -> np.ndarray:
    """The weights of the class part. Every round goes over all texts that are not held out."""
    weights, size = np.zeros(1 << CLASS_BITS, dtype=np.float32), 1 << CLASS_BITS
    texts = blocks.select("ends", "held_out", "tokens", "words")
    # Every task writes sums for all weights, so a task reads a few files where there are many.
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    texts = texts.coalesce(max(3 * cores, texts.rdd.getNumPartitions() // 3))
    for done in range(ROUNDS):
        shared = blocks.sparkSession.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, done=done) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, size))
            for batch in batches:
                for row in batch.to_pylist():
                    block = _Block(row, own_class)
                    history = features(block.last[block.learned], block.skipped[block.learned])
                    for nodes, took, odds, room in halvings(block.classes[block.learned], masses, size):
                        places = weight_places(history, nodes, room)
                        # All weights are zero at first.
                        odds = odds + weight_sums(shared.value, places) if done else odds
                        for total, more in zip(sums, gradient(places, took, odds, size)):
                            total += more
            parts = [part.astype(np.float32).tobytes() for part in np.split(sums, SLICES, axis=1)]
            tasks = [TaskContext.get().partitionId() // SUMMED] * SLICES
            yield pa.RecordBatch.from_pydict({"slice": list(range(SLICES)), "tasks": tasks, "part": parts})

        def add(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(part, np.float32) for part in found["part"])
            return pd.DataFrame({"slice": [key[0]], "part": [total.tobytes()]}).assign(tasks=0)

        sums = texts.mapInArrow(learn, "slice long, tasks long, part binary")
        # First over some tasks, then over these sums, so that no group grows with the number of tasks.
        for keys in (["slice", "tasks"], ["slice"]):
            sums = sums.groupBy(*keys).applyInPandas(add, "slice long, part binary, tasks long")
        weights = weights.copy()
        for row in sums.collect():
            slope, curve = np.frombuffer(row["part"], np.float32).reshape(2, -1)
            weights[row["slice"] * len(slope) : (row["slice"] + 1) * len(slope)] += STEP * slope / (curve + PULL)
    return weights


def short_codes(masses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A Huffman code, by which the tokens of all leaves together pass the fewest halvings: the path to each leaf as the bits
    of a number, and how many there are. On every level, the nodes that are halved again have the lowest numbers."""
    order, count = np.argsort(masses, kind="stable"), len(masses)
    weights, parents = [*masses[order].tolist(), *[0.0] * (count - 1)], [0] * (2 * count - 1)
    leaf, joined = 0, count
    for new in range(count, 2 * count - 1):
        for _ in range(2):
            if leaf < count and (joined == new or weights[leaf] <= weights[joined]):
                light, leaf = leaf, leaf + 1
            else:
                light, joined = joined, joined + 1
            weights[new] += weights[light]
            parents[light] = new
    depths = [0] * (2 * count - 1)
    for node in range(2 * count - 3, -1, -1):
        depths[node] = depths[parents[node]] + 1
    lengths = np.array(depths[:count])
    codes, code, before = np.zeros(count, np.int64), -1, 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        code = (code + 1) >> max(0, before - int(lengths[at]))
        codes[at], before = code, int(lengths[at])
    back = np.argsort(order)
    return codes[back], lengths[back]


def score_class(words: np.ndarray, last: np.ndarray, skipped: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Train the softmax inside one class on its ``learned`` tokens. Gives the log chance of every token in its class, how
    often its word was learned, and the number of learned words. Words that were not are one outcome together."""
    number, distinct = pd.factorize(words, sort=True)
    counts = np.bincount(number[learned], minlength=len(distinct))
    known = counts > 0
    leaves = np.where(known, np.cumsum(known), 0)[number]
    masses = np.concatenate([[max(DISCOUNT * known.sum(), 1e-9)], counts[known] - DISCOUNT])
    codes, lengths = short_codes(masses)
    # From left to right in the tree, so that the tokens which a level still halves are a slice, and those of a node are neighbours.
    from_left = codes << (lengths.max() - lengths)
    orders = [tokens[np.argsort(from_left[leaves[tokens]], kind="stable")] for tokens in (np.flatnonzero(learned), np.flatnonzero(~learned))]
    histories = [features(last[order], skipped[order]) for order in orders]
    paths = [leaves[order] for order in orders]
    totals = [np.zeros(len(order)) for order in orders]
    uses = np.bincount(leaves, minlength=len(codes))
    for level in range(lengths.max()):
        left = np.maximum(lengths - level, 1)
        nodes, took, deeper = codes >> left, (codes >> (left - 1)) & 1, lengths > level
        halves = np.bincount((2 * nodes + took)[deeper], masses[deeper])
        prior = np.zeros(len(codes))
        prior[deeper] = np.log(halves[1::2] / halves[::2])[nodes[deeper]]
        here = [path[: np.count_nonzero(deeper[path])] for path in paths]
        room = WEIGHTS_A_TOKEN * np.bincount(nodes[deeper], uses[deeper]).astype(np.int64) + 1
        places = [weight_places(history[:, : len(x)], nodes[x], room) for history, x in zip(histories, here)]
        weights, trained = np.zeros(room.sum()), here[0]
        for done in range(ROUNDS):
            # All weights are zero at first.
            odds = prior[trained] + weight_sums(weights, places[0]) if done else prior[trained]
            slope, curve = gradient(places[0], took[trained], odds, len(weights))
            weights += STEP * slope / (curve + PULL)
        for total, x, at in zip(totals, here, places):
            total[: len(x)] += log_chance(took[x], prior[x] + weight_sums(weights, at))
    scores = np.empty(len(words))
    for order, total in zip(orders, totals):
        scores[order] = total
    return scores, counts[number], int(known.sum())


def _score_members(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
    """What the tokens of one class add to each document of each block: how many are known, log counts and log chances."""
    columns = {"words": "<i8", "last": "<u4", "skipped": "<u4"}
    parts = {name: [_unpacked(x, kind) for x in found[name]] for name, kind in columns.items()}
    parts["learned"] = [np.unpackbits(_unpacked(x, "u1"), count=len(words)).astype(bool) for x, words in zip(found["learned"], parts["words"])]
    cuts = np.cumsum([len(x) for x in parts["words"]])[:-1]
    scores, counts, distinct = score_class(*(np.concatenate(x) for x in parts.values()))
    sums = {"docs": [], "known": [], "logs": [], "scores": []}
    for steps, *values in zip(found["docs"], *(np.split(x, cuts) for x in (counts > 0, np.log10(counts + 1), scores))):
        # Tokens are in the order of their documents.
        steps = _unpacked_numbers(steps)
        firsts = np.flatnonzero(np.concatenate([[True], steps[1:] > 0]))
        sums["docs"].append(_packed_numbers(np.diff(np.cumsum(steps)[firsts], prepend=0)))
        known, logs, scores = (np.add.reduceat(x, firsts, dtype=np.float64) for x in values)
        sums["known"].append(_packed_numbers(known))
        sums["logs"].append(_packed(logs))
        sums["scores"].append(_packed(scores.astype("<f4")))
    result = pd.DataFrame({"block": found["block"], "distinct": 0}).assign(**sums)
    # The number of words is a row of its own, below all blocks.
    return pd.concat([result, pd.DataFrame({"block": [-1], "distinct": [distinct]})])[PARTS.replace(",", "").split()[::2]]


def _add_members(heads: pa.Table, parts: pa.Table) -> pa.Table:
    """Add what the classes found about a block's tokens to its documents."""
    heads = heads.drop_columns("block").sort_by("place")
    if not len(heads):
        distinct = [sum(parts["distinct"].to_pylist())]
        return pa.table({name: distinct if name == "distinct" else pa.nulls(1, heads.schema.field(name).type) for name in heads.column_names}, heads.schema)
    sums = [heads[name].to_numpy().copy() for name in ("n_known", "log_counts", "score")]
    for steps, *found in zip(*(parts[name].to_pylist() for name in ("docs", "known", "logs", "scores"))):
        docs, (known, logs, scores) = np.cumsum(_unpacked_numbers(steps)), found
        for total, more in zip(sums, (_unpacked_numbers(known), _unpacked(logs, "<f8"), _unpacked(scores, "<f4"))):
            # Each document stands there once.
            total[docs] += more
    for name, total in zip(("n_known", "log_counts", "score"), sums):
        heads = heads.set_column(heads.column_names.index(name), name, pa.array(total))
    return heads


def _most_frequent(blocks: DataFrame, count: int) -> np.ndarray:
    """About the most frequent words of the training texts, the end token among them, sorted and filled up to ``count``."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, trained = _unpacked(row["words"], "<i8"), _unpacked(row["trained"], "<i4")
                top = np.argsort(-trained, kind="stable")[: 2 * count]
                yield pa.RecordBatch.from_pydict({"word": words[top], "n": trained[top].astype(np.int64)})

    found = blocks.select("words", "trained").mapInArrow(candidates, "word long, n long").where(F.col("word") != int(END_WORD))
    top = found.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0").orderBy(F.desc("n"), "word").limit(count - 1).collect()
    return np.sort(np.array([row["word"] for row in top] + [END_WORD] * (count - len(top)), dtype=np.int64))


def _class_totals(blocks: DataFrame, own_class: np.ndarray) -> np.ndarray:
    """Training tokens of each class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * len(own_class))
        for batch in batches:
            for row in batch.to_pylist():
                total += np.bincount(word_classes(_unpacked(row["words"], "<i8"), own_class), _unpacked(row["trained"], "<i4"), len(total))
        yield pa.RecordBatch.from_pydict({"class": np.arange(len(total)), "n": total.astype(np.int64)})

    totals = np.zeros(2 * len(own_class), dtype=np.int64)
    for row in blocks.select("words", "trained").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).collect():
        totals[row["class"]] = row["n"]
    return totals


def score_texts(docs: DataFrame, held_out: str = "held_out", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its log10 probability, after learning from those that are not ``held_out``.

    Words are folded from A-Z to a-z, and each text ends with an end token. Columns: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens whose word occurs in training), ``train_tokens``, ``base_score`` (word frequencies
    alone, with one added to each) and ``score``. All words of a class that never occurred in training count as one
    outcome. A missing text is empty and has the end token only; a missing ``held_out`` is false. Rows that repeat an id
    or have none are scored each for itself. An empty table gives no rows. Other columns are not read.
    """
    bound_text_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column), F.coalesce(F.col(held_out), F.lit(False)))
    blocks = staged(texts.mapInArrow(_blocks, BLOCK), "token-blocks")
    n_train = blocks.agg(F.sum("learned")).first()[0] or 0
    # As many classes as balance their number with their size.
    own_class = _most_frequent(blocks, 1 << max(4, round(np.log2(np.sqrt(n_train + 1) / 32))))
    totals = _class_totals(blocks, own_class)
    masses = totals + 0.5
    shared = docs.sparkSession.sparkContext.broadcast(train_classes(blocks, own_class, masses))

    def score_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, size = _Block(row, own_class), len(row["ends"])
                history, score = features(block.last, block.skipped), np.zeros(len(block.docs))
                for nodes, took, odds, room in halvings(block.classes, masses, 1 << CLASS_BITS):
                    score += log_chance(took, odds + weight_sums(shared.value, weight_places(history, nodes, room)))
                counts = np.where(block.classes < len(own_class), totals[block.classes], 0)
                sums = [np.bincount(block.docs, x, size) for x in (counts > 0, np.log10(counts + 1), score)]
                columns = [[row["block"]] * size, range(size), row["doc_ids"], row["held_out"], np.bincount(block.docs), sums[0].astype(np.int64), *sums[1:], [0] * size]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["block", *TOTALS.replace(",", "").split()[::2]])

    def by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row, own_class)
                first = np.searchsorted(block.classes, len(own_class))
                classes, firsts = np.unique(block.classes[first:], return_index=True)
                columns = {"class": classes, "block": np.full(len(classes), row["block"])}
                for name in ("docs", "words", "last", "skipped", "learned"):
                    parts = np.split(getattr(block, name)[first:], firsts[1:])[: len(classes)]
                    # Steps from document to document are small numbers, which take less room.
                    columns[name] = [_packed_numbers(np.diff(x, prepend=0)) if name == "docs" else _packed(np.packbits(x) if name == "learned" else x) for x in parts]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if i < 2 else pa.binary()) for i, x in enumerate(columns.values())], list(columns))

    tokens = blocks.select("block", "doc_ids", "held_out", "ends", "tokens", "words")
    heads = tokens.mapInArrow(score_classes, f"block long, {TOTALS}")
    # A number of its own: by their packed size, Spark would put most classes into a few tasks.
    members = tokens.mapInArrow(by_class, MEMBERS).repartition(len(own_class), "class")
    parts = members.groupBy("class").applyInPandas(_score_members, PARTS)
    found = staged(heads.groupBy("block").cogroup(parts.groupBy("block")).applyInArrow(_add_members, TOTALS), "text-scores")
    n_words = int((totals[: len(own_class)] > 0).sum()) + (found.agg(F.sum("distinct")).first()[0] or 0)
    base = F.col("log_counts") - F.col("n_tokens") * float(np.log10(n_train + n_words + 1))
    return found.where("place is not null").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"),
        base.alias("base_score"), (F.col("score") / float(np.log(10))).alias("score"),
    )


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document. A seventh of the ids, chosen by checksum, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held_out")))
