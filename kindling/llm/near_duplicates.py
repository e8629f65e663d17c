"""Near duplicates: groups of documents that share most of their five-word windows.

Two documents link when the Jaccard similarity of their sets of windows reaches a threshold; the result is the
connected components of these links. It is exact, and is found by a grouped prefix join:

1. Documents with equal sets form one class, of which only the smallest id goes on.
2. At 80 %, at most a fifth of a document's windows can be missing in a partner. Windows are counted over a fixed
   share of all hash values, and a document with more than that fifth in no other document has no partner. This
   leaves the few documents that do repeat others.
3. Their windows are put in order from rare to frequent. Two linked documents share one of their first windows
   (the prefix). Documents with the same prefix and the same number of windows form one group, and groups that
   have a prefix window in common and similar sizes become pairs. Marks, some bits for the windows of a document, show
   of most pairs that too many windows differ, and these are dropped before any row is made for them.
4. Pairs are expanded to members and verified in rounds. A round compares all members with a few pivots for each
   window and group, and joins what links to one component. Pairs inside a component need no further look, so the
   next rounds, with sixteen times as many pivots each, only see what is still apart. The last one has every
   pair. A large group of copies thus costs a few comparisons a document and not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.sources.staging import staged
from kindling.llm.words import chunks, mixed, shingle_sets

PERCENT = 80
WIDTH = 5
#: Share of the hash values whose windows are counted in step 2.
COUNTED_SHARE = 0.3
#: Window hashes are cut to so many bits, which keeps shuffled rows small.
HASH_BITS = 52
FIRST_PIVOTS, MORE_PIVOTS = 2, 16
#: Numbers of 64 bits that mark a document's windows.
MARKS = 8
#: Bits for each id that a filter holds, and the most that it has in all (8 MB). The first keep wrong hits at 3 %.
BITS_AN_ID, MOST_BITS = 32, 1 << 26
#: Bits of one bitmap that Spark builds.
BITMAP_BITS = 1 << 15
#: Rows without an id get numbers from here on, so that components are named by an id where they have one.
FIRST_MADE_ID = 1 << 62


def _window_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The ids of some neighbouring documents and their sets of windows, for a bounded amount of text at a time."""
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist()
        for part in chunks(texts):
            sets = shingle_sets(texts[part], width)
            yield ids[part], [np.unique(x >> np.uint64(64 - HASH_BITS)).astype(np.int64) for x in sets]


def _sizes(docs: DataFrame, width: int) -> DataFrame:
    """Each document's number of windows, and two sums over them that only equal sets share."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _window_sets(batches, width):
            sums = [[int(mixed(x.astype(np.uint64) + np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for x in sets] for salt in (1, 2)]
            columns = [pa.array(ids, pa.int64()), pa.array(map(len, sets), pa.int64()), *(pa.array(x, pa.int64()) for x in sums)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "sum1", "sum2"])

    return docs.mapInArrow(measure, "doc_id long, n long, sum1 long, sum2 long")


def _with_made_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a number made from the text where ``doc_id`` is missing; equal texts without an id share it."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(FIRST_MADE_ID)
    return docs.select(F.coalesce("doc_id", made).alias("doc_id"), "text")


def _lone_windows(docs: DataFrame, width: int) -> DataFrame:
    """For each document, how many of its counted windows are in no other document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = int(COUNTED_SHARE * (1 << HASH_BITS))
        for ids, sets in _window_sets(batches, width):
            counted = [x[: np.searchsorted(x, limit)] for x in sets]
            windows, first, times = np.unique(np.concatenate([np.empty(0, np.int64), *counted]), return_index=True, return_counts=True)
            owner = np.repeat(ids, [len(x) for x in counted])[first]
            columns = [pa.array(windows), pa.array(owner, pa.int64(), mask=times > 1)]
            yield pa.RecordBatch.from_arrays(columns, ["window", "owner"])

    # An owner is missing where several neighbouring documents have the window.
    found = docs.mapInArrow(count, "window long, owner long").groupBy("window").agg(F.count("*").alias("n"), F.max("owner").alias("doc_id"))
    return found.where("n = 1 and doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("lone"))


def _names(mark: str) -> list[str]:
    return [f"{mark}{i}" for i in range(MARKS)]


def _may_link(percent: int, known: str = "") -> F.Column:
    """False where the marks of ``a`` and ``b`` show that they do not link.

    Every bit that differs stands for a window that only one of them has. For groups, ``known`` names the bits that all
    members agree on, and only these count.
    """
    bits = [f"(mark{i}_a ^ mark{i}_b)" + (f" & {known}{i}_a & {known}{i}_b" if known else "") for i in range(MARKS)]
    differing = " + ".join(["lone_a", "lone_b", *(f"bit_count({x})" for x in bits)])
    return F.expr(f"{100 + percent} * ({differing}) <= {100 - percent} * (n_a + n_b)")


def _id_filter(ids: DataFrame) -> tuple[np.ndarray, F.Column]:
    """Bits that are set at the place of each ``doc_id``, and the place. Few other ids have a place whose bit is set."""
    count = min(MOST_BITS, BITS_AN_ID * ids.count()) // BITMAP_BITS + 1
    place = F.expr(f"pmod(xxhash64(doc_id), {count * BITMAP_BITS}L)")
    bits = np.zeros((count, BITMAP_BITS // 8), dtype=np.uint8)
    # Spark numbers bits and bitmaps from 1.
    maps = ids.groupBy(F.bitmap_bucket_number(place + 1).alias("map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits"))
    for row in maps.collect():
        bits[row["map"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel(), place


def _ordered_windows(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """``id``, ``n``, ``lone`` (windows that no other has), ``shared`` (the others, rare ones first), ``prefix`` and marks of
    possible partners. A bit of the marks is set where an odd number of shared windows fall on it.

    Texts are chosen where they are read, by a filter of the ids in ``classes``, since a join would shuffle all of them. The
    few others that pass are copies, which link with their class, or have no partner."""
    bits, place = _id_filter(classes)
    chosen = docs.sparkSession.sparkContext.broadcast(bits)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passing() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column(2).to_numpy()
                yield batch.filter(pa.array((chosen.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))

        for ids, sets in _window_sets(passing(), width):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["id", "windows"])

    # Equal texts without an id share a made one, and one of them stands for all.
    texts = docs.where("doc_id is not null").unionByName(_with_made_ids(docs.where("doc_id is null")).dropDuplicates(["doc_id"]))
    sets = staged(texts.select("doc_id", "text", place.alias("place")).mapInArrow(expand, "id long, windows array<long>"), "window-sets")
    windows = sets.select("id", F.size("windows").alias("n"), F.explode("windows").alias("window"))
    frequency = windows.groupBy("window").agg(F.count("*").alias("documents")).where("documents > 1")
    bit = f"shiftleft(1L, cast(x.window div {MARKS} % 64 as int))"
    # Made from the whole list, so that they are not shuffled with each part of it.
    marks = [F.expr(f"aggregate(w, 0L, (bits, x) -> if(x.window % {MARKS} = {i}, bits ^ {bit}, bits))").alias(f"mark{i}") for i in range(MARKS)]
    ordered = F.sort_array(F.collect_list(F.struct("documents", "window"))).alias("w")
    shared = windows.join(frequency, "window").groupBy("id", "n").agg(ordered).withColumn("lone", F.expr("n - size(w)"))
    spare = F.expr(f"n * {100 - percent} div 100 - lone")
    prefix = F.slice("w.window", 1, spare.cast("int") + 1).alias("prefix")
    return shared.where(spare >= 0).select("id", "n", "lone", F.col("w.window").alias("shared"), prefix, *marks)


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``id``, ``component``) after joining the components that ``links`` (``a``, ``b``) connect.

    A component is named by its smallest id. In each turn every component moves to its smallest neighbour, and the
    links between what is left are carried over, until none is left.
    """
    of = lambda side: labels.select(F.col("id").alias(side), F.col("component").alias(f"{side}_to"))
    edges = links.join(of("a"), "a").join(of("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
    while True:
        edges = staged(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "component-links")
        if edges.isEmpty():
            return labels
        # The smaller end of a link lies in column a.
        moves = staged(edges.groupBy(F.col("b").alias("component")).agg(F.min("a").alias("to")), "component-moves")
        to = lambda side: moves.select(F.col("component").alias(side), F.col("to").alias(f"{side}_to"))
        labels = staged(labels.join(moves, "component", "left").select("id", F.coalesce("to", "component").alias("component")), "components")
        edges = edges.join(to("a"), "a", "left").join(to("b"), "b").select(F.coalesce("a_to", "a").alias("a"), F.col("b_to").alias("b"))


def _unit(column: str) -> F.Column:
    """A hash of the column between 0 and 1."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / F.lit(float(1 << 53))


def _open_windows(placed: DataFrame, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members and components of each group, and the windows that still connect different components."""
    groups = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    listed = postings.select("group", "open").join(groups, "group").select("low", "high", "members", F.inline("open"))
    # The most frequent component of a window's groups; only what lies outside it is compared.
    counts = listed.groupBy("window", "low").agg(F.count("*").alias("n"), F.max("high").alias("high"), F.max("members").alias("members"))
    windows = counts.groupBy("window").agg(
        F.max_by("low", F.struct("n", "low")).alias("main"), F.sum("n").alias("groups"), F.min("low").alias("least"),
        F.max("high").alias("most"), F.max("members").alias("largest"),
    )
    return groups, staged(windows.where("least < most"), "open-windows")


def _with_open_windows(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """``postings`` without the windows that are not in ``windows``, and without groups that have no other."""
    left = postings.select("group", F.inline("open")).join(windows.select("window"), "window", "left_semi")
    left = left.groupBy("group").agg(F.collect_list(F.struct("window", "left")).alias("open"))
    return staged(postings.drop("open").join(left, "group"), "open-groups")


def _round_pairs(placed: DataFrame, postings: DataFrame, groups: DataFrame, windows: DataFrame, pivots: int, percent: int) -> DataFrame:
    """Pairs of members to compare in this round."""
    # Groups are joined before their windows become rows, and so are shuffled once.
    listed = postings.join(groups, "group").select("*", F.inline("open")).drop("open").join(windows, "window")
    listed = listed.withColumns({"apart": F.expr("low <> main or high <> main"), "pivot": _unit("group") * F.col("groups") < pivots})
    carried = ("group", "n", "lone", "left", "members", "apart", "pivot", *_names("mark"), *_names("known"))
    side = lambda s, role: listed.where(role).select("window", *[F.col(c).alias(f"{c}_{s}") for c in carried])
    # Where both groups play both parts with all their members, one direction compares everything.
    twice = F.col("apart_b") & F.col("pivot_a") & (F.greatest("members_a", "members_b") <= pivots) & (F.col("group_a") > F.col("group_b"))
    # At their first common window, two documents can have no more in common than what is left of either list.
    similar = F.expr(f"{100 + percent} * least(left_a, left_b) >= {percent} * (n_a + n_b)")
    pairs = side("a", "apart").join(side("b", "pivot"), "window").where(similar & ~twice & _may_link(percent, "known"))
    pairs = pairs.select("group_a", "group_b", F.col("members_b").alias("members")).distinct()
    facts = ("group", "component", "n", "lone", *_names("mark"))
    member = lambda s: placed.select(F.col("id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in facts])
    chosen = pairs.join(member("b"), "group_b").where(_unit("b") * F.col("members") < pivots)
    return chosen.join(member("a"), "group_a").where(F.expr("component_a <> component_b") & _may_link(percent)).select("a", "b")


def _linked(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    # Late rounds name few members, and only these need to be shuffled with their windows.
    named = staged(pairs.select(F.col("a").alias("id")).distinct().unionByName(pairs.select(F.col("b").alias("id")).distinct()), "compared-members")
    members = members.join(named, "id", "left_semi")
    side = lambda s: members.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("shared").alias(f"shared_{s}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", F.size(F.array_intersect("shared_a", "shared_b")))
    return both.where(f"100 * common >= {percent} * (n_a + n_b - common)").select("a", "b")


def near_duplicate_components(
    docs: DataFrame, percent: int = PERCENT, width: int = WIDTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for every row.

    Words are folded from A-Z to a-z. A text with fewer than ``width`` words has all of them as one window; a missing
    text, or one without words, has none and links with nothing. Ids are whole numbers; rows that repeat an id count as
    copies where their texts are equal. A row without an id takes part under a number from FIRST_MADE_ID on that is made
    from its text, and keeps its missing ``doc_id``. Other columns are not read.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    given, made = docs.where("doc_id is not null"), _with_made_ids(docs.where("doc_id is null"))
    sizes = _sizes(given, width).withColumn("made", F.lit(False)).unionByName(_sizes(made, width).withColumn("made", F.lit(True)))
    sizes = staged(sizes, "window-counts")
    key = ["n", "sum1", "sum2"]
    classes = staged(sizes.where("n > 0").groupBy(key).agg(F.min("doc_id").alias("doc_id")), "window-classes")
    possible = classes.join(_lone_windows(_with_made_ids(docs), width), "doc_id", "left")
    possible = staged(possible.where(f"coalesce(lone, 0) <= n * {100 - percent} div 100 and n > 1").select("doc_id"), "possible-partners")
    ordered = _ordered_windows(docs, possible, width, percent)
    members = staged(ordered.withColumn("group", F.xxhash64("n", "prefix")), "prefix-members")
    # The members of a group have equally many shared windows, since that decides how long a prefix is.
    marks = [F.bit_and(x).alias(x) for x in _names("mark")]
    known = [F.bitwise_not(F.bit_or(x).bitwiseXOR(F.bit_and(x))).alias(name) for x, name in zip(_names("mark"), _names("known"))]
    postings = members.groupBy("group").agg(*[F.first(x).alias(x) for x in ("n", "lone", "prefix")], *marks, *known)
    # For each window, how many shared ones are left from there on.
    places = F.expr("transform(prefix, (x, i) -> struct(x as window, n - lone - i as left))").alias("open")
    postings = staged(postings.select("*", places).drop("prefix"), "prefix-groups")
    labels, pivots, compared = members.select("id", F.col("id").alias("component")), FIRST_PIVOTS, None
    while True:
        placed = members.select("id", "group", "n", "lone", *_names("mark")).join(labels, "id")
        groups, windows = _open_windows(placed, postings)
        most = windows.agg(F.max(F.greatest("groups", "largest"))).first()[0]
        if most is None:
            break
        # Components only grow, so a window whose groups are all in one needs no further look. At first, few are.
        postings = postings if compared is None else _with_open_windows(postings, windows)
        pairs = _round_pairs(placed, postings, groups, windows, pivots, percent)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = staged(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        compared = pairs if compared is None else compared.unionByName(pairs)
        labels = merge_components(labels, _linked(pairs, members, percent))
        if most <= pivots:
            break
        pivots *= MORE_PIVOTS
    named = classes.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    named = named.select(*key, F.coalesce("component", "doc_id").alias("component_id"))
    given_id = F.when(~F.col("made"), F.col("doc_id")).alias("doc_id")
    return sizes.join(named, key, "left").select(given_id, F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
