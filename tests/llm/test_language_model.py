"""The language model against plain counting, and that its chances are chances."""

import math
import re
from collections import Counter

import numpy as np

from kindling.llm import language_model

# Made-up texts: missing, empty, repeated, with one id twice and without an id.
ROWS = [
    (1, "The cat sat on the mat.", False),
    (2, "the CAT sat on the rug.", False),
    (3, "A dog sat\ton the mat.", True),
    (4, None, False),
    (5, "", None),
    (6, "   ", True),
    (7, "The cat sat on the mat.", False),
    (7, "Ärger über Öl", False),
    (None, "the mat", True),
    (2**60 + 1, "long " * 5000 + "cat", False),
]
SCHEMA = "doc_id long, text string, held_out boolean, score string"


def counted(rows):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [(i, bool(out), [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold)), None]) for i, text, out in rows]
    counts = Counter(word for _, out, words in texts if not out for word in words)
    total = sum(counts.values())
    base = lambda words: sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words)
    return [(i, out, len(words), sum(counts[word] > 0 for word in words), total, round(base(words), 6)) for i, out, words in texts]


def test_counts_and_base_scores_equal_plain_counting(spark):
    docs = spark.createDataFrame([(*row, "own") for row in ROWS], SCHEMA).repartition(3)
    found = language_model.score_texts(docs).collect()
    order = lambda rows: sorted(rows, key=str)
    assert order((*row[:5], round(row.base_score, 6)) for row in found) == order(counted(ROWS))
    assert all(row.score < 0 for row in found)


def test_empty_table_has_no_scores(spark):
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chances_of_all_words_of_a_class_sum_to_one():
    rng = np.random.default_rng(3)
    words, last, skipped = rng.integers(0, 12, 400), rng.integers(0, 5, 400).astype("<u4"), np.zeros(400, "<u4")
    # One token for each word and one for a new word, all after the same history, are only scored.
    asked = np.arange(13)
    words, last = np.concatenate([words, asked]), np.concatenate([last, np.full(13, 2, "<u4")])
    learned = np.arange(len(words)) < 400
    scores, counts, distinct = language_model.score_class(words, last, np.zeros(len(words), "<u4"), learned)
    assert distinct == 12 and counts[-13:].tolist() == [*np.bincount(words[:400], minlength=12), 0]
    assert abs(np.exp(scores[-13:]).sum() - 1) < 1e-6


def test_frequent_words_pass_few_halvings():
    masses = np.array([1.0, 2, 60, 3, 1, 30, 3])
    codes, lengths = language_model.short_codes(masses)
    assert (0.5**lengths).sum() == 1 and lengths[2] == 1 and lengths[5] == 2
    paths = [format(code, f"0{length}b") for code, length in zip(codes.tolist(), lengths.tolist())]
    assert not any(a != b and b.startswith(a) for a in paths for b in paths) and len(set(paths)) == 7
    assert [x.tolist() for x in language_model.short_codes(np.ones(1))] == [[0], [0]]


def test_words_are_predicted_from_the_words_before(spark):
    # Each word of these made-up texts follows from the one before, so frequencies alone say little.
    texts = [(i, " ".join(f"w{(i * 7 + k) % 50}" for k in range(40)), i % 7 == 2, None) for i in range(300)]
    found = language_model.score_texts(spark.createDataFrame(texts, SCHEMA)).where("held_out").toPandas()
    assert found["score"].sum() > 0.4 * found["base_score"].sum()


def test_whole_numbers_take_little_room():
    # Made-up token places: small ones are frequent.
    places = (np.random.default_rng(3).pareto(0.7, 100_000) * 20).clip(0, 100_000).astype(np.int64)
    packed = language_model._packed_numbers(places)
    assert language_model._unpacked_numbers(packed).tolist() == places.tolist()
    assert len(packed) < 0.9 * len(language_model._packed(places.astype("<i4")))
    assert len(language_model._unpacked_numbers(language_model._packed_numbers(places[:0]))) == 0
