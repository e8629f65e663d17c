"""The packed audit of filters against applying them document by document."""

from __future__ import annotations

import re
from itertools import permutations

from kindling.llm.filter_audit import audit_filters, failure_masks

DOCS = "doc_id long, text string, lang string, quality string"
LABELS = "doc_id long, quality int, toxic int"


def _failures(docs):
    seen, found = set(), []
    for doc_id, text, lang, _ in sorted(docs):
        text = text or ""
        words = [w for w in re.split(r"[ \t-\r]+", text) if w]
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        found.append((doc_id, lang or "", {name for name, failed in fails.items() if failed}))
    return found


def _expected(docs, labels):
    marks = {doc_id: (quality == 1, toxic == 1) for doc_id, quality, toxic in labels}
    found, shapley = {}, {}
    failures = _failures(docs)
    for part in {part for _, part, _ in failures}:
        for order in map("".join, permutations("ABCDE")):
            left = [(doc_id, fails) for doc_id, p, fails in failures if p == part]
            everything = left
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, fails in left if name in fails]
                redundant = sum(name in fails for _, fails in everything) - len(removed)
                left = [(doc_id, fails) for doc_id, fails in left if name not in fails]
                lost = [sum(marks.get(doc_id, (False, False))[i] for doc_id in removed) for i in (0, 1)]
                found[part, order, step] = len(left), len(removed), redundant, sum(fails == {name} for _, fails in everything), *lost
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def test_audit_equals_applying_the_filters(spark):
    words = [f"word{i}" for i in range(250)]
    texts = [" ".join(words), " ".join(words[:90] * 3), "SHOUTING " * 10, "a # sign " + " ".join(words), "short", "", None, "été \x0b " * 300, " ".join(words * 200)]
    docs = [(n, texts[n * 7 % len(texts)], ["en", "de", None, ""][n % 4], "a clashing column") for n in range(120)]
    labels = [(n, n % 2, n % 3 // 2) for n in range(0, 120, 2)] + [(999, 1, 1)]
    found = audit_filters(failure_masks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))).collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == _expected(docs, labels)
    assert len(found) == 3 * 600


def test_rows_without_an_id_and_repeated_rows_count_once_each(spark):
    docs = spark.createDataFrame([(None, "same", "en", None), (None, "same", "en", None), (1, "same", "en", None), (1, "same", "en", None)], DOCS)
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (None, 1, 1)], LABELS)
    rows = {(r.mask, r.good, r.toxic): r.n for r in failure_masks(docs, labels).collect()}
    assert rows == {(1, True, True): 1, (17, True, True): 1, (17, False, False): 2}


def test_no_documents(spark):
    assert audit_filters(failure_masks(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))).count() == 0
