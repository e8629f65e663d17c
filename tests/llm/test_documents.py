"""The document operators against brute force, on small made-up tables with missing, empty, long and repeated rows."""

from __future__ import annotations

import hashlib
import random
import re
import subprocess
import sys
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindling.llm import exact_duplicates, language_model, near_duplicates, packing, personal_data, quality, token_counts, token_files
from kindling.llm.encoding import TextEncoder, WordTable, read_vocabulary

SPACES = r"[\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, keep_id string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base = sentence(120)
    near = [" ".join("changed" if i in rng.sample(range(120), 2) else w for i, w in enumerate(base.split())) for _ in range(30)]
    texts = [None, "", " \n\t", "one", "ONE", "a b c d", "a b  c d", base, base.upper(), base.replace(" ", "\n"), *near]
    texts += [sentence(rng.randint(1, 400)) for _ in range(40)] + [sentence(30_000), "x" * 200_000]
    return [(3 * i + 1, text, "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    tokenizer = TextEncoder(read_vocabulary()).tokenizer
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_exact_duplicates(docs, rows, empty):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(hashlib.sha256(re.sub(SPACES, " ", text or "").encode()).hexdigest(), []).append(doc_id)
    expected = [(i, min(ids), len(ids), i == min(ids), digest) for digest, ids in groups.items() for i in ids]
    assert sorted(map(tuple, exact_duplicates.group_exact_duplicates(docs).collect())) == sorted(expected)
    assert exact_duplicates.group_exact_duplicates(empty).count() == 0


def test_one_of_rows_that_repeat_an_id_stays(spark):
    found = exact_duplicates.group_exact_duplicates(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.kept) for r in found.collect()) == [(0, False), (1, False), (1, True)]


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for doc_id, text, _ in rows:
        found = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    expected = sorted((i, len(sets[i]), component[i]) for i in sets)
    assert len(set(component.values())) < len(rows) - 20
    assert sorted(map(tuple, near_duplicates.near_duplicate_components(docs).collect())) == expected
    assert near_duplicates.near_duplicate_components(empty).count() == 0


def test_members_of_a_family_that_differ_are_not_compared(spark, monkeypatch):
    # Made-up texts: all share a passage, and every two of them at most one of their two other parts.
    part = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [f"{part('all', 60)} {part(f'p{a}x', 20)} {part(f'p{b}x', 20)}" for a in range(10) for b in range(a)]
    compared, linked = [], near_duplicates._linked
    monkeypatch.setattr(near_duplicates, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string")
    found = near_duplicates.near_duplicate_components(docs).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id] == [len(texts)]
    assert 1 <= sum(compared) < 20


def test_texts_of_possible_partners_are_chosen_without_a_join(spark, monkeypatch):
    # Made-up texts: every tenth has a near copy.
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    rows = [(i, text(i)) for i in range(300)] + [(1000 + i, text(i) + " more") for i in range(0, 300, 10)]
    plans, sets, staged = {}, [], near_duplicates.staged

    def watched(df, name):
        plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
        found = staged(df, name)
        sets.extend([found.count()] if name == "window-sets" else [])
        return found

    monkeypatch.setattr(near_duplicates, "staged", watched)
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, _ in rows}
    assert "Join" not in plans["window-sets"] and 60 <= sets[0] < 120


def test_near_duplicates_without_an_id(spark):
    text = lambda salt: " ".join(f"{salt}{i}" for i in range(60))
    rows = [(7, text("a")), (None, text("a") + " more"), (None, text("b")), (None, text("b")), (None, text("b") + " more"), (None, None), (9, text("c"))]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = Counter((r.component_id, r.n_shingles > 0) for r in found)
    assert sorted(groups.values()) == [1, 1, 2, 3] and groups[7, True] == 2 and None not in {r.component_id for r in found}
    assert sorted(r.doc_id or 0 for r in found) == [0, 0, 0, 0, 0, 7, 9]


def test_token_files_round_trip(spark, docs, rows, empty, encode, tmp_path):
    expected, start = [], 0
    for doc_id, text, _ in rows:
        ids = [*encode(text), 2]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    token_files.write_token_files(docs, str(tmp_path / "some"), read_vocabulary(), end_id=2)
    assert sorted(map(tuple, token_files.read_token_index(spark, str(tmp_path / "some")).collect())) == expected
    token_files.write_token_files(empty, str(tmp_path / "none"), read_vocabulary(), end_id=2)
    assert token_files.read_token_index(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("values", [[0], [1, 1, 1], [5, 5, 700, 10**6], list(range(0, 9000, 7))])
def test_elias_fano(values):
    found = token_files.EliasFano.of(np.array(values))
    assert [found.select(i) for i in range(len(values))] == found.values(len(values)).tolist() == values


def test_packing_keeps_every_token(docs, rows, empty, encode):
    pieces = packing.token_pieces(docs, read_vocabulary(), end_id=0, capacity=512)
    placed = packing.pack_sequences(pieces, groups=2, capacity=512).toPandas().sort_values(["sequence_id", "offset"])
    ends = placed["offset"] + placed["length"]
    follows = (placed["sequence_id"] == placed["sequence_id"].shift()) & (placed["offset"] == ends.shift())
    assert ((placed["offset"] == 0) | follows).all() and ends.max() <= 512
    for doc_id, text, _ in rows:
        own = placed[placed["doc_id"] == doc_id].sort_values("piece")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == [*encode(text), 0]
    assert placed["sequence_id"].nunique() <= placed["length"].sum() / 512 * 1.02 + 2
    assert packing.pack_sequences(packing.token_pieces(empty, read_vocabulary(), 0), 1).count() == 0


def test_neighbours_are_packed_without_a_shuffle(spark, docs, rows, empty, encode, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    pieces = packing.token_pieces(docs.coalesce(1), read_vocabulary(), end_id=0, capacity=512)
    found = packing.pack_neighbours(pieces, capacity=512)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == docs._jdf.queryExecution().executedPlan().toString().count("Exchange")
    placed = found.toPandas().sort_values(["sequence_id", "offset"])
    ends = placed["offset"] + placed["length"]
    follows = (placed["sequence_id"] == placed["sequence_id"].shift()) & (placed["offset"] == ends.shift())
    assert ((placed["offset"] == 0) | follows).all() and ends.max() <= 512
    for doc_id, text, _ in rows:
        own = placed[placed["doc_id"] == doc_id].sort_values("piece")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == [*encode(text), 0]
    assert placed["sequence_id"].nunique() <= placed["length"].sum() / 512 * 1.02 + 5
    assert packing.pack_neighbours(packing.token_pieces(empty, read_vocabulary(), 0)).count() == 0


def test_texts_are_encoded_and_packed_by_one_worker(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    monkeypatch.setattr(packing, "ROWS_A_BATCH", 7)
    one = docs.coalesce(1)
    found = packing.pack_texts(one, read_vocabulary(), end_id=0, capacity=512)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    apart = packing.pack_neighbours(packing.token_pieces(one, read_vocabulary(), end_id=0, capacity=512), capacity=512)
    assert found.columns == apart.columns
    texts, places = ["doc_id", "piece", "start", "length", "ids"], ["sequence_id", "offset"]
    found, apart = found.toPandas(), apart.toPandas()
    assert sorted(map(str, found[texts].values.tolist())) == sorted(map(str, apart[texts].values.tolist()))
    assert not found[places].duplicated().any() and found.groupby("sequence_id")["length"].sum().max() <= 512
    assert packing.pack_texts(empty, read_vocabulary(), 0).count() == 0


def test_pipeline_packs_with_one_worker_a_task(spark, docs):
    import corpus_pipeline

    plan = corpus_pipeline.pack(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_a_word_table_grows_without_a_second_copy_of_it():
    table, n = WordTable(), 200_000
    keys = np.random.default_rng(3).permutation(2 * n).astype(np.uint64)
    table.add(keys[:n], np.ones(n, np.int64), keys[:n])
    tracemalloc.start()
    table.add(keys[n : n + 1000], np.ones(1000, np.int64), keys[n : n + 1000])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    rows = table.find(keys[: n + 1000])
    assert np.array_equal(table.ids[table.begins[rows]], keys[: n + 1000]) and set(table.find(keys[n + 1000 :])) == {-1}
    assert peak < 30 * n


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_a_worker_returns_the_memory_it_frees():
    code = """
import numpy as np
from kindling.llm.batches import return_freed_memory
pages = lambda: int(open("/proc/self/statm").read().split()[1])
return_freed_memory()
np.ones(1 << 20, np.uint8)  # by default, freeing this makes the allocator keep blocks up to its size
before, blocks = pages(), [(np.ones(700_000, np.uint8), np.ones(100_000, np.uint8)) for _ in range(100)]
kept = [small for _, small in blocks]
del blocks
print(pages() - before)
"""
    found = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert int(found.stdout) < 5000


def test_packing_keeps_large_and_missing_ids(spark):
    ids = [None, 1152921504606846977, 9007199254740993, None, 5]
    pieces = spark.createDataFrame([(i, 10) for i in ids], "doc_id long, length long")
    assert sorted(r.doc_id or 0 for r in packing.pack_sequences(pieces, 1).collect()) == sorted(i or 0 for i in ids)


def test_full_pieces_are_not_grouped(spark):
    pieces = spark.range(500).selectExpr("cast(null as long) as doc_id", "cast(id as int) as piece", "if(id < 490, 64L, id - 480) as length")
    found = packing.pack_sequences(pieces, groups=1, capacity=64).toPandas()
    full = found["length"] == 64
    assert len(found) == 500 and full.sum() == 490 and found[full]["sequence_id"].is_unique
    assert (found[full]["sequence_id"] >= 1 << 32).all() and (found[~full]["sequence_id"] < 1 << 32).all()


def test_text_facts(rows):
    found = quality.text_facts([text for _, text, _ in rows] + ["a b c a b c\nx | y\n\n \nx | y\n#é"])
    for i, text in enumerate([text for _, text, _ in rows] + ["a b c a b c\nx | y\n\n \nx | y\n#é"]):
        own, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        times = Counter(zip(own, own[1:], own[2:]))
        repeated = {i + k for i in range(len(own) - 2) if times[tuple(own[i : i + 3])] > 1 for k in range(3)}
        expected = (len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[k][i] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_quality_without_trusted_text_uses_the_simple_rules(docs, empty, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    weights = quality.trusted_ratio_weights(docs, labels)
    found = quality.with_verdict(docs, weights)
    assert found.where("verdict.kept <> (not verdict.base_failed)").count() == 0
    assert found.columns == [*docs.columns, "verdict"]
    assert quality.with_verdict(empty, weights).count() == 0


def test_counts_follow_edits(spark, docs, rows, encode):
    rng = random.Random(1)
    edits = [(i, p, p + rng.choice((0, 3, 40)), rng.choice(("", " ", "new", " two words ", None))) for i, text, _ in rows for p in (0, rng.randint(0, len(text or "")))]
    trees = token_counts.build_token_trees(docs, read_vocabulary())
    edits = spark.createDataFrame(edits, "doc_id long, start long, end long, new string")
    found = token_counts.update_token_trees(docs, trees, edits, read_vocabulary()).collect()
    assert len(found) == len(rows)
    assert all(row.n_tokens == len(encode(row.text)) and sum(row.leaf_chars) == len(row.text) for row in found)


def test_counts_keep_rows_that_repeat_an_id_or_have_none(spark, encode):
    rows = [(None, "one two"), (None, "three"), (None, None), (2**60 + 1, "a b c"), (2**60 + 1, "other words here"), (5, "same"), (5, "same")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    edits = spark.createDataFrame([(2**60 + 1, 0, 1, "new")], "doc_id long, start long, end long, new string")
    trees = token_counts.build_token_trees(docs, read_vocabulary())
    found = token_counts.update_token_trees(docs, trees, edits, read_vocabulary()).collect()
    edited = [(i, "new" + text[1:] if i == 2**60 + 1 else text or "") for i, text in rows]
    expected = [(i or 0, text, len(encode(text))) for i, text in edited]
    assert sorted((r.doc_id or 0, r.text, r.n_tokens) for r in found) == sorted(expected)


def test_personal_data(spark):
    # Made-up contact and account data.
    text = "Mail jo.doe@mail.example.org, a@b; call +1 (555) 010-4477 from 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111 not 4111 1111 1111 1112"
    docs = spark.createDataFrame([(1, text), (2, None), (2, ""), (3, "é" * 9 + " x@y.zz")], "doc_id long, text string")
    found = [(r.doc_id, [(x.kind, x.start, x.end) for x in r.found if x.strict]) for r in personal_data.find_personal_data(docs).collect()]
    at = lambda kind, value: (kind, text.index(value), text.index(value) + len(value))
    expected = [at("email", "jo.doe@mail.example.org"), at("phone", "+1 (555) 010-4477"), at("ip", "10.0.0.255"), at("card", "4111 1111 1111 1111")]
    assert sorted(found) == [(1, expected), (2, []), (2, []), (3, [("email", 10, 16)])]


def test_long_secrets_and_capitals_are_candidates_as_a_whole(spark):
    # Made-up credential and address.
    secret, address = "token=" + "a1B2" * 150, "JO (AT) MAIL (DOT) ORG"
    texts = spark.createDataFrame([(f"SEE {secret} END",), (address,)], "text string")
    found = lambda kind: [x.value for r in texts.select(personal_data._matches(kind, *personal_data.LOOSE[kind]).alias("m")).collect() for x in r.m or []]
    assert found("secret") == [secret] and found("email") == [address]


def test_agreement_alone_ranks_votes():
    likely = personal_data.labeler_posteriors({(1, 1, 1): 50, (1, 1, 0): 40, (-1, -1, 0): 60, (-1, 1, -1): 10})
    assert likely[1, 1, 1] > 0.9 and likely[-1, -1, 0] < 0.1


def test_language_model_beats_word_frequencies_on_held_out_text(spark):
    rng = random.Random(2)
    kinds = [[f"{a}{i}" for i in range(30)] for a in ("lo", "mi", "ta")]
    texts = [(i, " ".join(rng.choice(kinds[i % 3]) for _ in range(60))) for i in range(3000)] + [(3001, None), (3002, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("held_out", F.col("doc_id") % 7 == 2)
    found = language_model.score_texts(docs).toPandas()
    held_out = found[found["held_out"] & (found["n_tokens"] > 1)]
    assert len(found) == 3002 and held_out["score"].sum() > 0.9 * held_out["base_score"].sum()
    assert (found[found["doc_id"] > 3000]["n_tokens"] == 1).all()
