"""Token ids of whole texts by the tokenizers library, with the ids of each word remembered."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd

from kindling.llm.words import Words, chunks

WORDS_A_CALL = 200
REMEMBERED_WORDS = 1_000_000
CHUNK_CHARS = 500_000
#: Groups of words that are encoded in one call; the library keeps much more than the ids of each.
GROUPS_A_CALL = 25


def read_vocabulary(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizers file; without a path, ``name`` in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


def spans_of(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions begins[0], begins[0] + 1, ... of all spans, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordTable:
    """Token ids by word hash, in sorted arrays of a few dozen bytes a word."""

    def __init__(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.begins = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 for those not in the table."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        rows = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[rows] == keys, rows, -1)

    def add(self, keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Puts keys that are not in the table yet where they belong; no second copy of the whole table is made."""
        begins = np.cumsum(lengths) - lengths + len(self.ids)
        order = np.argsort(keys)
        places = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, places, keys[order])
        self.begins = np.insert(self.begins, places, begins[order])
        self.lengths = np.insert(self.lengths, places, lengths[order])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without the tokenizer's own start and end tokens.

    Where a vocabulary splits at white space and drops it, a text's ids are those of its words one after the
    other. Each word is then encoded once and remembered, at most REMEMBERED_WORDS of them, since natural text
    repeats them. Texts of other vocabularies, and texts that may hold an added token such as an end mark, are
    encoded as a whole.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.mark = os.path.commonprefix([t.content for t in self.tokenizer.get_added_tokens_decoder().values()])
        added = bool(self.tokenizer.get_added_tokens_decoder())
        one, two = self._whole(["one", "two"])
        self.by_word = self._whole([" one  two\n"]) == [one + two] and (bool(self.mark) or not added)
        self.fold_case = self._whole(["ONE"]) == [one]
        self.table = WordTable()

    def _whole(self, texts: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode words in groups, and tell by its offset which word a token comes from."""
        groups = [words[i : i + WORDS_A_CALL] for i in range(0, len(words), WORDS_A_CALL)]
        lengths, ids = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
        calls = (groups[i : i + GROUPS_A_CALL] for i in range(0, len(groups), GROUPS_A_CALL))
        encoded = (self.tokenizer.encode_batch([" ".join(g) for g in call], add_special_tokens=False) for call in calls)
        for group, found in zip(groups, chain.from_iterable(encoded)):
            begins = np.concatenate([[0], np.cumsum([len(word) + 1 for word in group])])
            offsets = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found))[::2]
            lengths.append(np.diff(np.searchsorted(offsets, begins)))
            ids.append(np.array(found.ids, dtype=np.uint32))
        self.table.add(keys, np.concatenate(lengths), np.concatenate(ids))

    def _by_word(self, texts: Sequence[str]) -> list[bytes]:
        words = Words(texts)
        codes, keys = pd.factorize(words.hashes(self.fold_case))
        if len(self.table.keys) + len(keys) > REMEMBERED_WORDS:
            self.table = WordTable()
        rows = self.table.find(keys)
        if len(new := np.flatnonzero(rows < 0)):
            at = np.empty(len(keys), np.int64)
            at[codes] = np.arange(len(codes))
            data, at = words.data.tobytes(), at[new]
            spelled = [data[a:b].decode("utf-8") for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            self._learn(keys[new], spelled)
            rows = self.table.find(keys)
        lengths = self.table.lengths[rows][codes]
        ids = self.table.ids[spans_of(self.table.begins[rows][codes], lengths)].astype("<u4").tobytes()
        ends = (np.concatenate([[0], np.cumsum(lengths)])[words.bounds] * 4).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; a missing text has none."""
        texts = [text or "" for text in texts]
        found: list[bytes] = []
        for part in chunks(texts, CHUNK_CHARS):
            if self.by_word:
                plain = ["" if self.mark and self.mark in text else text for text in texts[part]]
                ids = self._by_word(plain)
                found += [x if p or not t else self._whole([t])[0] for x, p, t in zip(ids, plain, texts[part])]
            else:
                found += self._whole(texts[part])
        return found


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this Python process; it outlives a task, and so do its words."""
    return TextEncoder(vocabulary)
