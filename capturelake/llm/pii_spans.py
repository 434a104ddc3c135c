"""Finding and redacting personal data with boosted trees over candidate spans.

Spans in the plain formats (mail and IP addresses, card and phone numbers that pass their checks) are
always reported. Generators with high recall propose further spans: long number groups, written-out
mail addresses, long tokens. Words beside a proposal settle some of them either way; so do the plain
spans, rewritten as people write them to hide or shorten them (no ``+``, ``[at]``, ``[dot]``). From these
gradient-boosted trees learn the formats, which leaves out the words that settled them, and score the
proposals that nothing settles. Thresholds are calibrated per kind on proposals that the scoring trees have not seen. All steps
are DataFrame functions and Spark's own model library.

Patterns are written so that matching takes time in proportion to the text: a match can only start
where its run of characters starts, and repeated groups do not back off.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.llm.rows import keyed, read_table, row_key, saved

KINDS = ["email", "ip", "card", "phone"]
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENERATORS = {
    "number": r"(?<![0-9])[0-9](?:[ ()./-]{0,2}[0-9]){7,40}+(?![0-9])",
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[\[(]at[\])]) ?[A-Za-z0-9-]++"
               r"(?:\.[A-Za-z0-9-]++| ?[\[(]dot[\])] ?[A-Za-z0-9-]++)*+",
    "secret": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
}
#: What stands before personal data, and before other values of the same formats.
KEY_NAMES = r"(?i)(?:token|secret|password|passwd|api.?key)[\"' ]*[:=][\"' ]*$"
PHONE_WORDS = r"(?i)\b(?:phone|telephone|tel|call|fax|mobile|cell)\b"
CARD_WORDS = r"(?i)\b(?:card|visa|account|iban)\b"
MAIL_WORDS = r"(?i)\b(?:e-?mail|mail|contact|write)\b"
OTHER_NUMBERS = r"(?i)(?:\b(?:isbn|issn|doi|id|version|order|pages?|volume|vol|table|figure|total|size|price|between|from|about)[ :.]*|[=/#$€£_a-z-])$"
OTHER_TOKENS = r"(?i)(?:sha|md5|hash|digest|checksum|commit|integrity|uuid|base64|href|src|url)[^ ]{0,8}[ :=,\"']*$"
DATE_OR_DECIMAL = r"^(?:(?:19|20)[0-9]{2}[-/. ][01]?[0-9][-/. ]|[0-9]{1,2}[-/. ][0-9]{1,2}[-/. ](?:19|20)[0-9]{2}|[0-9]+\.[0-9]+$)"
MIN_PRECISION = 0.95
CONTEXT = 24
SPANS = "array<struct<kind:string,start:int,end:int,match:string>>"


def spans_of(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern from left to right with start and end in code points, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + F.length(pair["before"])
        end = begin + F.length(pair["match"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.when(pair["match"].isNull(), so_far).otherwise(
            F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans")))

    pairs = F.zip_with(F.split(text, pattern, -1), matches, lambda b, m: F.struct(b.alias("before"), m.alias("match")))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(F.array().cast(SPANS))


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits end in the right check digit."""
    each = F.transform(F.split(F.reverse(digits(match)), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (i % 2 + 1))
    return F.aggregate(each, F.lit(0), lambda s, d: s + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _valid(span: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    count = F.length(digits(span["match"]))
    return (F.when(span["kind"] == "ip", span["match"].rlike(rf"^{part}\.{part}\.{part}\.{part}$"))
            .when(span["kind"] == "card", passes_luhn(span["match"]))
            .when(span["kind"] == "phone", (count >= 9) & (count <= 15)).otherwise(True))


def _place(span: Column) -> Column:
    """Order of spans: by start, then kind, then end."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), span["kind"])
    return F.struct(span["start"].alias("start"), F.when(order > 0, order).otherwise(len(KINDS) + 1).alias("order"),
                    span["end"].alias("end"), span["kind"].alias("kind"))


def ordered(spans: Column) -> Column:
    return F.transform(F.array_sort(F.transform(spans, _place)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                                                    s["end"].alias("end")))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def proposals(docs: DataFrame) -> DataFrame:
    """``doc_id, key, base`` (spans in the plain formats) and ``proposed`` (all others, with the text before them)."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), text.alias("text"))
    base = F.filter(F.concat(*[spans_of(F.col("text"), k, p) for k, p in FORMATS.items()]), _valid)
    more = F.concat(*[spans_of(F.col("text"), k, p) for k, p in GENERATORS.items()])
    before = lambda s: F.substring(F.col("text"), F.greatest(F.lit(1), s["start"] + 1 - CONTEXT), F.least(F.lit(CONTEXT), s["start"]))
    return found.select("doc_id", "key", ordered(base).alias("base"), F.transform(
        more, lambda s: s.withField("before", before(s))).alias("proposed"))


def features(proposed: DataFrame) -> DataFrame:
    """Numbers that describe the format ``match`` of each proposal ``p``."""
    match = F.col("match")
    count = F.length(digits(match))
    letters = F.length(F.regexp_replace(match, "[^A-Za-z]", ""))
    values = [
        F.col("p.kind") == "number", F.col("p.kind") == "address", F.length(match), count, letters, F.length(match) - count - letters,
        count / F.length(match), F.length(F.regexp_replace(match, r"[^.]", "")), F.length(F.regexp_replace(match, "[^0-9a-f]", "")),
        match.contains("@"), match.rlike(r"[\[(](?:at|dot)[\])]"), passes_luhn(match) & (count > 0), match.rlike(DATE_OR_DECIMAL),
        F.size(F.split(match, "[^0-9]+")), F.length(F.regexp_extract(match, "^[0-9]*", 0)), F.length(F.regexp_extract(match, "[0-9]*$", 0)),
        match.rlike("[A-Z]") & match.rlike("[a-z]"), dotted(match),
    ]
    named = proposed.select("*", *[v.cast("double").alias(f"f{i}") for i, v in enumerate(values)])
    return VectorAssembler(inputCols=[f"f{i}" for i in range(len(values))], outputCol="features").transform(named)


def dotted(match: Column) -> Column:
    """Whether an address ends in a domain, with its dots written out or not."""
    return match.rlike(r"(?i)(?:\.|[\[(]dot[\])] ?)[a-z]{2,}$")


def rewritten(match: Column, draw: Column) -> Column:
    """A plain mail address as it is written to hide it, in one of three ways."""
    ways = [(" [at] ", " [dot] "), ("[at]", "."), (" (at) ", " (dot) ")]
    hidden = [F.replace(F.replace(match, F.lit("."), F.lit(dot)), F.lit("@"), F.lit(at)) for at, dot in ways]
    return F.get(F.array(*hidden), F.pmod(draw, F.lit(len(ways))).cast("int"))


def settled_label(plain: Column) -> Column:
    """1 or 0 where the words beside a proposal, its being ``plain`` or its format settle what it is, else null."""
    kind, match, before = F.col("p.kind"), F.col("match"), F.col("p.before")
    count, grouped = F.length(digits(match)), match.rlike("[0-9][^0-9]+[0-9]")
    dated = match.rlike(DATE_OR_DECIMAL)
    phone = count.between(9, 15) & ~dated
    number = (F.when(plain & phone, 1).when(before.rlike(CARD_WORDS) & count.between(13, 19) & ~dated, 1)
              .when(before.rlike(PHONE_WORDS) & phone, 1).when(~phone | ~grouped | before.rlike(OTHER_NUMBERS), 0))
    address = F.when(~dotted(match), 0).when(plain | before.rlike(MAIL_WORDS), 1)
    mixed = match.rlike("[A-Za-z][0-9]|[0-9][A-Za-z]")
    secret = (F.when(before.rlike(KEY_NAMES) & match.rlike("[0-9]"), 1)
              .when(~mixed | before.rlike(OTHER_TOKENS) | ~before.rlike(r"[=:\"']\s*$"), 0))
    return F.when(kind == "number", number).when(kind == "address", address).otherwise(secret).cast("double")


def added_spans(found: DataFrame) -> DataFrame:
    """``key`` and ``added``: proposals apart from all plain spans that their context settles or the trees accept."""
    def overlaps(*kinds: str) -> Column:
        return F.exists("base", lambda b: b["kind"].isin(*kinds) & (b["start"] < F.col("p.end")) & (F.col("p.start") < b["end"]))

    plain = F.when(F.col("p.kind") == "number", overlaps("phone")).when(F.col("p.kind") == "address", overlaps("email")).otherwise(False)
    draw = F.xxhash64("key", "p.start")
    each = (found.select("key", "base", F.explode("proposed").alias("p"))
            .select("key", "p", overlaps(*KINDS).alias("covered"), plain.alias("plain"), draw.alias("draw")).where("plain or not covered")
            .withColumn("match", F.when(F.col("plain") & (F.col("p.kind") == "address"), rewritten(F.col("p.match"), F.col("draw")))
                        .otherwise(F.col("p.match"))))
    described = saved(features(each.withColumn("label", settled_label(F.col("plain"))))
                      .select("key", "p", "covered", "label", "draw", "features"))
    card = (F.length(digits(F.col("p.match"))) > 15) | F.col("p.before").rlike(CARD_WORDS)
    kind = F.when(F.col("p.kind") == "address", "email").when(F.col("p.kind") == "secret", "secret").when(card, "card").otherwise("phone")
    span = F.struct(kind.alias("kind"), F.col("p.start").alias("start"), F.col("p.end").alias("end"))
    accepted = described.where("not covered and label = 1").select("key", span.alias("span"))
    learned = accepted_by_trees(described)
    if learned is not None:
        accepted = accepted.unionByName(learned.select("key", span.alias("span")))
    return accepted.groupBy("key").agg(F.collect_set("span").alias("added"))


def trained_trees(settled: DataFrame) -> GBTClassificationModel | None:
    """Trees trained on the settled proposals, each row standing for ``n`` alike; None where all have one label."""
    seen = settled.agg(F.count("*").alias("rows"), F.countDistinct("label").alias("labels")).first()
    if seen["labels"] < 2:
        return None
    # Below the square of this number of bins, Spark finds the places to split at on all rows.
    bins = max(32, math.isqrt(seen["rows"]) + 1)
    return GBTClassifier(maxIter=10, maxDepth=3, seed=1, weightCol="n", maxBins=bins).fit(settled)


def accepted_by_trees(described: DataFrame) -> DataFrame | None:
    """Those unsettled proposals that trees trained on the settled ones accept; None where these cannot teach any.

    All settled proposals train the trees, and all set the thresholds: for these, each half is scored by trees that were
    trained on the other one. Proposals that look alike to the trees are one row, weighted by their number.
    """
    settled = saved(described.where("label is not null").groupBy(
        F.col("p.kind").alias("kind"), "label", "features", F.pmod("draw", F.lit(2)).alias("half")).agg(F.count("*").cast("double").alias("n")))
    halves = [trained_trees(settled.where(F.col("half") == half)) for half in (0, 1)]
    model = trained_trees(settled)
    if model is None or None in halves:
        return None
    chance = vector_to_array("probability")[1]
    scored = [trees.transform(settled.where(F.col("half") != half)).select("kind", "label", "n", F.round(chance, 2).alias("chance"))
              for half, trees in enumerate(halves)]
    steps = scored[0].unionByName(scored[1]).groupBy("kind", "chance").agg(
        F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("chance")).collect()
    least: dict[str, float] = {}
    right: dict[str, float] = {}
    total: dict[str, float] = {}
    for r in steps:  # at most a hundred steps per kind
        right[r["kind"]], total[r["kind"]] = right.get(r["kind"], 0) + r["right"], total.get(r["kind"], 0) + r["n"]
        if r["chance"] >= 0.5 and right[r["kind"]] >= MIN_PRECISION * total[r["kind"]]:
            least[r["kind"]] = r["chance"]
    if not least:
        return None
    enough = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])[F.col("p.kind")]
    return model.transform(described.where("label is null and not covered")).where(F.round(chance, 2) >= enough)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, key, base`` and ``spans`` (those of ``base`` and the added ones) of each document, in order.

    Null texts count as empty, equal rows get equal spans, and no documents give no rows. Only
    ``doc_id`` and ``text`` are read.
    """
    found = saved(proposals(docs))
    joined = found.join(added_spans(found), "key", "left")
    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(ordered(F.concat("base", "added")))
    return joined.select("doc_id", "key", "base", spans.alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in brackets; null texts stay null."""
    spans = personal_data(docs).where(F.size("spans") > 0).groupBy("key").agg(F.first("spans").alias("spans"))
    text = F.col("row.text")

    def replace(so_far: Column, span: Column) -> Column:
        between = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        fresh = F.struct(F.concat(so_far["out"], between, F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("out"), span["end"].alias("at"))
        return F.when(span["start"] >= so_far["at"], fresh).otherwise(
            F.struct(so_far["out"].alias("out"), F.greatest(so_far["at"], span["end"]).alias("at")))

    clean = F.aggregate("spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), replace,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    joined = keyed(docs).join(spans, "key", "left")
    return joined.select(F.col("row").withField("text", F.when(F.col("spans").isNull(), text).otherwise(clean)).alias("row")).select("row.*")


def personal_data_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document of ``documents``, with counts and a digest of the plain formats."""
    found = personal_data(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
