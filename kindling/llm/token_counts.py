"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves of about a thousand characters, each starting at white space, where no token can cross. A
segment tree over the leaves holds the number of tokens of every subtree. After an edit, only the touched leaves and
what the edit may have joined them with are encoded, and the sums above them are updated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.llm.encoding import TextEncoder, encoder
from kindling.llm.words import chunks

LEAF_CHARS = 1000
_RUN_STARTS = re.compile(r"(?<!\s)\s")

TREE = "doc_id long, text_hash long, leaf_chars array<int>, tree array<long>"


def leaf_bounds(text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Where leaves begin, and the length of the text. A leaf ends at the first white space after ``leaf_chars``."""
    bounds = [0]
    while found := _RUN_STARTS.search(text, bounds[-1] + leaf_chars):
        bounds.append(found.start())
    return [*bounds, len(text)]


def build_tree(tokens: np.ndarray) -> np.ndarray:
    """Sums over pairs of leaves, pairs of pairs and so on; node i has the children 2i and 2i + 1, node 1 is the root."""
    size = 1 << (len(tokens) - 1).bit_length()
    tree = np.zeros(2 * size, dtype=np.int64)
    tree[size : size + len(tokens)] = tokens
    for i in range(size - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def set_leaf(tree: np.ndarray, leaf: int, tokens: int) -> None:
    """Change one leaf and the sums above it, in place."""
    node = len(tree) // 2 + leaf
    change = tokens - tree[node]
    while node:
        tree[node] += change
        node //= 2


def _token_count(tool: TextEncoder, texts: list[str]) -> np.ndarray:
    return np.array([len(ids) // 4 for ids in tool.encode(texts)], dtype=np.int64)


def edit_text(text: str, leaf_chars: np.ndarray, edits: list[tuple[int, int, str]]) -> tuple[str, list[tuple[int, int, str]]]:
    """The edited text, and which leaves have a new one: first leaf, last leaf, text.

    An edit replaces the characters from its start to its end. Edits refer to the text as it was; they apply in order of
    their starts, and one that begins before the end of the last one is left out. Positions beyond the text count as
    its end.
    """
    bounds = np.concatenate([[0], np.cumsum(leaf_chars)])
    leaf_of = lambda place: int(np.clip(np.searchsorted(bounds, place, side="right") - 1, 0, len(leaf_chars) - 1))
    parts, regions, done = [], [], 0
    for start, end, new in sorted(edits):
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        if start < done:
            continue
        # The character before the edit belongs to the region, since the new text may continue its word.
        first, last = leaf_of(max(start - 1, 0)), leaf_of(max(end - 1, start - 1, 0))
        if regions and first <= regions[-1][1]:
            regions[-1][1] = max(last, regions[-1][1])
            regions[-1][2].append((start, end, new))
        else:
            regions.append([first, last, [(start, end, new)]])
        parts += [text[done:start], new]
        done = end
    found: list[tuple[int, int, str]] = []
    while regions:
        first, last, own = regions.pop(0)
        pieces, at = [], int(bounds[first])
        for start, end, new in own:
            pieces += [text[at:start], new]
            at = end
        region = "".join([*pieces, text[at : bounds[last + 1]]])
        if last + 1 < len(leaf_chars) and (not region or region[-1].isspace()):
            # White space may now continue into the next leaf, which begins with some.
            if regions and regions[0][0] == last + 1:
                _, last, more = regions.pop(0)
                regions.insert(0, [first, last, own + more])
            else:
                regions.insert(0, [first, last + 1, own])
            continue
        found.append((first, last, region))
    return "".join([*parts, text[done:]]), found


def _text_hash(column: str) -> F.Column:
    """Tells the texts of rows apart that repeat an id or have none."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit(""))).alias("text_hash")


def build_token_trees(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash``, ``leaf_chars`` and ``tree`` of every text; a missing text is an empty one. Other columns
    are not read."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, all_texts = batch.column(0).to_pylist(), [text or "" for text in batch.column(1).to_pylist()]
            hashes = batch.column(2).to_pylist()
            for part in chunks(all_texts):
                texts = all_texts[part]
                bounds = [leaf_bounds(text) for text in texts]
                tokens = _token_count(encoder(vocabulary), [text[a:b] for text, x in zip(texts, bounds) for a, b in zip(x, x[1:])])
                own = np.split(tokens, np.cumsum([len(x) - 1 for x in bounds])[:-1])
                columns = [
                    pa.array(ids[part], pa.int64()), pa.array(hashes[part], pa.int64()),
                    pa.array([np.diff(x) for x in bounds], pa.list_(pa.int32())), pa.array(map(build_tree, own), pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "leaf_chars", "tree"])

    return docs.select(F.col(id_column).cast("long"), text_column, _text_hash(text_column)).mapInArrow(build, TREE)


def update_token_trees(docs: DataFrame, trees: DataFrame, edits: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document of ``docs`` with its edited text and tree.

    ``trees`` come from ``build_token_trees`` or from an earlier update, and belong to the texts in ``docs``. ``edits``
    has ``doc_id``, ``start``, ``end`` and ``new`` (missing: nothing); see ``edit_text`` for how they apply. Columns:
    ``doc_id``, ``text``, ``text_hash``, ``leaf_chars``, ``tree``, ``tokens_before``, ``n_tokens`` and ``encoded_chars``,
    the characters that were encoded for this. Edits apply to every row with their id, so rows without an id stay as they
    are; edits of other documents are ignored.
    """

    def update(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = encoder(vocabulary)
        for rows in (rows.iloc[part] for rows in batches for part in chunks(rows["text"].tolist())):
            texts, found, pieces = [], [], []
            for text, chars, edits in zip(rows["text"], rows["leaf_chars"], rows["edits"]):
                own = [(x["start"], x["end"], x["new"] or "") for x in edits] if edits is not None else []
                text, regions = edit_text(text, chars, own) if own else (text, [])
                texts.append(text)
                found.append(regions)
                pieces += [region for _, _, region in regions]
            counts = iter(_token_count(tool, pieces).tolist())
            trees, leaves, before = [np.array(x) for x in rows["tree"]], [np.array(x) for x in rows["leaf_chars"]], []
            for tree, chars, regions in zip(trees, leaves, found):
                before.append(int(tree[1]))
                for first, last, region in regions:
                    chars[first : last + 1] = 0
                    chars[first] = len(region)
                    set_leaf(tree, first, next(counts))
                    for leaf in range(first + 1, last + 1):
                        set_leaf(tree, leaf, 0)
            encoded = [sum(len(region) for _, _, region in regions) for regions in found]
            yield pd.DataFrame(
                {"doc_id": rows["doc_id"], "text": texts, "leaf_chars": leaves, "tree": trees, "tokens_before": before,
                 "n_tokens": [int(tree[1]) for tree in trees], "encoded_chars": encoded}
            )

    by_doc = edits.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "new")).alias("edits"))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), _text_hash(text_column))
    # Rows with the same id and text have the same tree.
    trees = trees.select("doc_id", "text_hash", "leaf_chars", "tree").dropDuplicates(["doc_id", "text_hash"]).join(by_doc, "doc_id", "left")
    trees = trees.withColumnsRenamed({"doc_id": "tree_id", "text_hash": "tree_hash"})
    joined = texts.join(trees, F.col("doc_id").eqNullSafe(F.col("tree_id")) & (F.col("text_hash") == F.col("tree_hash")))
    # As text, since pandas turns whole numbers into floats where one is missing.
    joined = joined.select(F.col("doc_id").cast("string"), "text", "leaf_chars", "tree", "edits")
    schema = "doc_id string, text string, leaf_chars array<int>, tree array<long>, tokens_before long, n_tokens long, encoded_chars long"
    updated = joined.mapInPandas(update, schema)
    return updated.select(
        F.col("doc_id").cast("long"), "text", _text_hash("text"), "leaf_chars", "tree", "tokens_before", "n_tokens", "encoded_chars"
    )
