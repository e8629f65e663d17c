"""Target shares, language identification on held-out text, and the pipeline on the smallest table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from kindling.llm import language_id, mixing


def test_raking_meets_all_marginals():
    rng = np.random.default_rng(3)
    cells = pd.DataFrame([(a, b, rng.integers(100, 1000)) for a in "xyz" for b in "pq"], columns=["a", "b", "tokens"])
    targets = {"a": {"x": 0.3, "y": 0.3, "z": 0.4}, "b": {"p": 0.5, "q": 0.5}}
    share = mixing.rake(cells, targets, 0.3)
    taken = cells.assign(tokens=cells["tokens"] * share)
    for column, wanted in targets.items():
        found = taken.groupby(column)["tokens"].sum() / taken["tokens"].sum()
        assert all(abs(found[k] - v) < 1e-6 for k, v in wanted.items())
    assert abs(taken["tokens"].sum() / cells["tokens"].sum() - 0.3) < 1e-6 and share.max() <= 1


def test_sampling_handles_missing_values(spark):
    rows = [(1, "a", 10), (1, "a", 10), (2, None, 5), (3, "b", None), (4, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")
    found = mixing.sample_to_targets(docs, {"source": 1.0}, 1.0).collect()
    assert len(found) == 5 and {r.doc_id for r in found if r.sampled} == {1, 2}
    assert mixing.sample_to_targets(docs.limit(0), {"source": 1.0}, 1.0).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001).toPandas()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").toPandas().merge(found, on="doc_id")
    held_out = docs[docs["held_out"]]
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.97


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([("abc abc", "x"), ("déé dé", "y"), (None, "x"), ("12 !", None)], "text string, lang string")
    found = language_id.with_language(docs, language_id.learn_languages(docs)).collect()
    assert [r.language.lang_pred for r in found] == ["x", "y", "und", "und"]
    assert language_id.with_language(docs, None).where("language.lang_pred <> 'und'").count() == 0


def test_small_languages_of_one_script_are_told_apart(spark):
    # Made-up words: two small languages differ only in letters that are rare among all texts.
    common = [("".join(map(chr, range(33, 127))) * 20, "common")] * 20
    docs = spark.createDataFrame([*common, ("აბგ ბაგ გაბ", "first"), ("დევ ვედ ედვ", "second")], "text string, lang string")
    asked = spark.createDataFrame([("ბაგა გაბა",), ("ვედე დევე",)], "text string")
    found = language_id.with_language(asked, language_id.learn_languages(docs)).collect()
    assert [r.language.lang_pred for r in found] == ["first", "second"]


def test_pipeline_keeps_columns_and_good_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(step(spark, docs, odd), "step")
        assert docs.columns == columns and 0.7 * left < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == left


def test_a_language_of_copies_is_learned(spark):
    for text in ("eins zwei drei", "vier acht neun", "sechs sieben elf"):
        docs = spark.createDataFrame([(i, text, "de") for i in range(40)] + [(100, "one two three", "en")], "doc_id long, text string, lang string")
        assert set(language_id.learn_languages(docs, learned=20, id_column="doc_id").languages) == {"de", "en"}
        assert set(language_id.learn_languages(docs, learned=20).languages) == {"de", "en"}


def _documents(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string, verdict string, probability string, sampled string, `mixing topic` string"
    return spark.createDataFrame([(i, text, "en", "web", 1, "r", "v", "p", "s", "t") for i, text in rows], schema)


def test_duplicate_steps_decide_by_row(spark, odd):
    long = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"term{i}" for i in range(60))
    rows = [(1, long), (2, long), (2, other), (None, long), (None, "alone here with five words"), (3, other + " end"), (3, other + " end"), (4, None)]
    docs = _documents(spark, rows)
    exact = corpus_pipeline.drop_exact_duplicates(spark, docs, odd)
    assert exact.columns == docs.columns and exact.select("row", "verdict").distinct().collect() == [("r", "v")]
    left = [(r.doc_id, r.text) for r in exact.collect()]
    assert sorted(left, key=str) == sorted([(1, long), (2, other), (None, rows[4][1]), (3, other + " end"), (4, None)], key=str)
    near = corpus_pipeline.drop_near_duplicates(spark, docs, odd)
    left = [(r.doc_id, r.text) for r in near.collect()]
    assert sorted(left, key=str) == sorted([(1, long), (2, other), (None, rows[4][1]), (4, None)], key=str)
    for step in (corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates):
        assert step(spark, docs.limit(0), odd).count() == 0


def test_steps_keep_columns_with_names_of_their_own(spark, odd):
    names = {"verdict": "v", "probability": "p", "sampled": "s", "mixing topic": "t"}
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns({name: F.lit(value) for name, value in names.items()})
    for step in (corpus_pipeline.keep_good_text, corpus_pipeline.mix_sources):
        kept = step(spark, docs, odd)
        assert kept.columns == docs.columns
        assert kept.select(*names).distinct().collect() == [("v", "p", "s", "t")]
        assert step(spark, docs.limit(0), odd).count() == 0
