"""Personal data in texts: e-mail and IP addresses, card and phone numbers, and credentials.

Strict patterns find four kinds outright. Looser patterns add candidates that only some rules recognise. Three
labelers vote on every candidate: its form, a gazetteer (known domain endings, issuer and area codes, key names) and
the words before it. Nobody labels data by hand: expectation-maximisation estimates from agreement alone how reliable
each labeler is, and so how likely each combination of votes is personal data. These likelihoods train a logistic
classifier on what a candidate looks like, and it decides about the looser candidates.

All texts are searched with built-in Spark functions. Only counts of vote and feature combinations, a few hundred
rows at any size, come to the Spark driver for the two small fits.
"""

from __future__ import annotations

from itertools import product
from math import exp, log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindling.sources.staging import staged

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

#: Patterns, each with a text that every match contains. Possessive repeats and the checks on what goes before a match keep the time
#: linear in the length of a text, and leave the leftmost matches unchanged.
STRICT = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", ""),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
LOOSE = {
    "email": (r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}+ ?[(\[]at[)\] ]++[a-z0-9-]{1,63}+(?: ?[(\[]dot[)\] ]++[a-z0-9-]{1,63}+)++", ""),
    "phone": (r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\)|[0-9]{3})[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])", ""),
    "secret": (
        r"\bAKIA[0-9A-Z]{16}\b|(?i)\b(?:password|passwd|token|secret|api[_-]?key)[\x20\t]{0,8}+[=:][\x20\t]{0,8}+\"?[^\s\"]{8,}+\"?", "",
    ),
}
CONTEXT_CHARS = 32

DIGITS = "regexp_replace(value, '[^0-9]', '')"
VALID = {
    "email": "true",
    "ip": r"value rlike '^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\\.0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$'",
    "card": f"length({DIGITS}) between 14 and 19 and luhn_check({DIGITS})",
    "phone": f"length({DIGITS}) between 10 and 15",
}

#: What a vote of 1 (personal data) and of -1 (something else) looks for; no match is 0.
GAZETTEER = {
    "email": (r"(?i)[. ](com|org|net|edu|gov|io|de|fr|es|uk|eu|info)$", r"(?i)\.(png|jpg|gif|js|css|local|invalid)$"),
    "ip": (r"^(?!10\.|127\.|0\.|192\.168\.)[0-9]+\.", r"^(10\.|127\.|0\.|192\.168\.)"),
    "card": (r"^(4|5[1-5]|3[47]|6011|65|35)", r"^(0|1|7|8|9)"),
    "phone": (r"^(\+[1-9]|\(?[2-9])", r"^(\+0|\(?[01])"),
    "secret": (r"(?i)^(akia|password|passwd|token|secret|api)", r"(?i)(example|changeme|xxxx|\*{4})"),
}
CUES = {
    "email": r"(?i)(mail|contact|write|address|from|to)\W*$",
    "ip": r"(?i)(\bip|host|server|client|address|from)\W*$",
    "card": r"(?i)(card|visa|credit|account|payment|number)\W*$",
    "phone": r"(?i)(phone|tel|call|mobile|fax|contact|number)\W*$",
    "secret": r"(?i)(key|login|credential|export|set|auth)\W*$",
}
OTHER_CUES = r"(?i)(version|release|licen[cs]e|section|page|isbn|order|rfc|\bv)\W*$"
LABELERS = ("form", "listed", "context")
FEATURES = ("kind", "size", "digits", "mixed")
EM_TURNS, FIT_TURNS, RATE = 100, 400, 1.0


def _matches(kind: str, pattern: str, needed: str) -> F.Column:
    """An array of matches: the text, how many characters lie between it and the last match, and their end."""
    text, found = F.col("text"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    spans = F.transform(
        F.arrays_zip(found.alias("value"), gaps.alias("gap")),
        lambda x: F.struct(x["value"].alias("value"), F.length(x["gap"]).alias("gap"), F.substring(x["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before")),
    )
    return F.when(text.contains(needed) & text.rlike(pattern), spans)


def _by_kind(rules: dict[str, str]) -> str:
    return "case kind " + " ".join(f"when '{kind}' then {rule}" for kind, rule in rules.items()) + " end"


def _vote(column: str, yes: dict[str, str], no: dict[str, str]) -> F.Column:
    vote = F.lit(0)
    for kind in KINDS:
        vote = F.when((F.col("kind") == kind) & F.col(column).rlike(no[kind]), -1).when((F.col("kind") == kind) & F.col(column).rlike(yes[kind]), 1).otherwise(vote)
    return vote


def find_candidates(texts: DataFrame) -> DataFrame:
    """Candidate spans of ``texts`` (``row``, ``strict`` and ``loose`` maps of matches), with votes and features.

    ``valid`` marks what the strict rules accept. Looser candidates that overlap such a span are left out.
    """
    spans = None
    for level in ("strict", "loose"):
        for kind in STRICT if level == "strict" else LOOSE:
            own = texts.select("row", F.lit(kind).alias("kind"), F.lit(level == "strict").alias("strict"), F.posexplode(f"{level}_{kind}").alias("place", "match"))
            spans = own if spans is None else spans.unionByName(own)
    so_far = Window.partitionBy("row", "kind", "strict").orderBy("place")
    spans = spans.select("row", "kind", "strict", "place", "match.*")
    spans = spans.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far)).withColumn("start", F.col("end") - F.length("value"))
    spans = spans.withColumn("valid", F.col("strict") & F.expr(_by_kind(VALID)))
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # Backwards, since a frame that reaches to the last row is computed anew for each row.
    later = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.max(F.when(F.col("valid"), F.col("end"))).over(earlier)
    after = F.min(F.when(F.col("valid"), F.col("start"))).over(later)
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    spans = spans.withColumn("free", free).where("strict or free")
    letters, digits = F.length(F.regexp_replace("value", "[^A-Za-z]", "")), F.length(F.regexp_replace("value", "[^0-9]", ""))
    return spans.select(
        "row", "kind", "start", "end", "strict", "valid",
        F.when(F.col("strict"), F.when(F.col("valid"), 1).otherwise(-1)).otherwise(F.when(digits >= 4, 1).otherwise(0)).alias("form"),
        _vote("value", {k: v[0] for k, v in GAZETTEER.items()}, {k: v[1] for k, v in GAZETTEER.items()}).alias("listed"),
        _vote("before", CUES, dict.fromkeys(KINDS, OTHER_CUES)).alias("context"),
        F.least(F.length("value").cast("int") / 8, F.lit(4)).cast("int").cast("string").alias("size"),
        (4 * digits / F.greatest(F.length("value"), F.lit(1))).cast("int").cast("string").alias("digits"),
        ((letters > 0) & (digits > 0)).cast("string").alias("mixed"),
    )


def labeler_posteriors(counts: dict[tuple, int]) -> dict[tuple, float]:
    """How likely each combination of votes is personal data, by expectation-maximisation over ``counts``.

    Each labeler has a chance of each vote for personal data and for other text, and votes are independent given
    which of the two it is. The start is the majority, so that a vote of 1 keeps its meaning.
    """
    likely = {votes: 0.9 if sum(votes) > 0 else 0.1 if sum(votes) < 0 else 0.5 for votes in counts}
    total = sum(counts.values())
    for _ in range(EM_TURNS):
        weight = {side: {v: n * (likely[v] if side else 1 - likely[v]) for v, n in counts.items()} for side in (0, 1)}
        size = {side: sum(weight[side].values()) for side in (0, 1)}
        chance = {
            (side, i, vote): (sum(w for v, w in weight[side].items() if v[i] == vote) + 1) / (size[side] + 3)
            for side, i, vote in product((0, 1), range(len(LABELERS)), (-1, 0, 1))
        }
        for votes in counts:
            odds = log((size[1] + 1) / (total + 2)) - log((size[0] + 1) / (total + 2))
            odds += sum(log(chance[1, i, v]) - log(chance[0, i, v]) for i, v in enumerate(votes))
            likely[votes] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return likely


def fit_classifier(examples: dict[tuple, tuple[float, float]]) -> dict[tuple[int, str] | None, float]:
    """Logistic weights by feature position and value (None: the constant), from ``examples``: for each combination of
    features its number of candidates and how many of them are expected to be personal data."""
    weights: dict = {None: 0.0} | {(i, x): 0.0 for features in examples for i, x in enumerate(features)}
    total = sum(n for n, _ in examples.values())
    for _ in range(FIT_TURNS):
        slope = dict.fromkeys(weights, 0.0)
        for features, (n, good) in examples.items():
            keys = [None, *enumerate(features)]
            error = (good - n / (1 + exp(-sum(weights[k] for k in keys)))) / total
            for k in keys:
                slope[k] += error
        for k in weights:
            weights[k] += RATE * (slope[k] - 1e-4 * weights[k])
    return weights


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``found``, an array of spans in order of start and kind.

    A span has ``start``, ``end`` (in characters, end exclusive), ``kind`` and ``strict``, which is false for what the
    classifier added. A missing text counts as empty, and texts without personal data have an empty array. Rows that
    repeat an id are searched each for itself. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    matched = [_matches(k, *p).alias(f"{level}_{k}") for level, patterns in (("strict", STRICT), ("loose", LOOSE)) for k, p in patterns.items()]
    texts = staged(texts.select("id", "row", *matched), "text-matches")
    spans = staged(find_candidates(texts), "candidate-spans")
    groups = spans.groupBy(*LABELERS, *FEATURES).count().collect()
    votes: dict[tuple, int] = {}
    for group in groups:
        key = tuple(group[x] for x in LABELERS)
        votes[key] = votes.get(key, 0) + group["count"]
    likely = labeler_posteriors(votes)
    examples: dict[tuple, tuple[float, float]] = {}
    for group in groups:
        key, n = tuple(group[x] for x in FEATURES), group["count"]
        have = examples.get(key, (0.0, 0.0))
        examples[key] = have[0] + n, have[1] + n * likely[tuple(group[x] for x in LABELERS)]
    score = F.lit(0.0)
    for key, weight in (fit_classifier(examples) if examples else {}).items():
        score = score + (F.lit(weight) if key is None else F.when(F.col(FEATURES[key[0]]) == key[1], weight).otherwise(0.0))
    order = {kind: i for i, kind in enumerate(KINDS)}
    rank = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))[F.col("kind")]
    kept = spans.where(F.col("valid") | (~F.col("strict") & (score > 0))).select("row", F.struct("start", rank.alias("rank"), "end", "kind", "strict").alias("span"))
    found = kept.groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("found"))
    nothing = F.array().cast(found.schema["found"].dataType)
    return texts.select("id", "row").join(found, "row", "left").select(F.col("id").alias(id_column), F.coalesce("found", nothing).alias("found"))


def span_list(spans: F.Column) -> F.Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of strict spans of each kind in every document, their checksum, and the list of all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    strict = F.filter("found", lambda x: x["strict"])
    counts = [F.expr(f"cast(size(filter(found, x -> x.strict and x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in STRICT]
    return found.select("doc_id", *counts, F.sha2(span_list(strict), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))
