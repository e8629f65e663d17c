"""Collocations against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from kindling.llm import phrases
from kindling.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, score string"


def _expected(docs, least, top):
    counts = {}
    for _, text, lang, _ in docs:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        n, ranked = sum(c for p, c in f.items() if len(p) == 1), []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        nested = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        for p, a in candidates.items():
            if p not in nested:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(rows)


@pytest.mark.parametrize("group, small", [(1_000_000, 1 << 15), (400, 8)])
def test_collocations_equal_counting_all_phrases(spark, monkeypatch, group, small):
    # The second case has several groups, very frequent words and parts that are split by pivots.
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(phrases, "SMALL_PART", small)
    rng = random.Random(5)
    common = ["the", "of", "The", "a", "New York", "São Paulo é", "as soon as", "b\tc", "x, y", "end.\r\n", "é.É", "!?"]
    rare = [f"w{i}" for i in range(60)]
    text = lambda: " ".join(rng.choice(common if rng.random() < 0.7 else rare) for _ in range(rng.randrange(40)))
    docs = [(i, text(), ["en", "fr", None][i % 3], "a clashing column") for i in range(300)]
    docs += [(None, None, None, None), (1, "", "", None), (2, "again and again " * 3000, "en", None), (2, "again and again " * 3000, "en", None)]
    found = collocations(spark.createDataFrame(docs, SCHEMA), top=60)
    assert sorted(map(tuple, found.collect())) == _expected(docs, 10, 60)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
