"""Finds personal data: strict formats first, then look-alikes that boosted trees accept."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adverselens.llm.tables import keep, read_table

_LOCAL = "[A-Za-z0-9._%+-]"
#: Strict formats in the order in which kinds are listed.  A match starts where a run of its characters does.
#: Repeated groups are possessive, as others take a stack frame per repetition and overflow on long runs.
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMATS)
#: Loose formats that propose further spans.
PROPOSALS = {
    "email": r"(?<![^\s<(\[])[^\s@<>()\[\]]{1,64}+(?:@|\s?[(\[](?i:at)[)\]]\s?)[^\s@<>()\[\]]*[^\s@<>()\[\].,;:!?]",
    "phone": r"(?<![^\s(:])[(+]?[0-9][0-9 ()./-]{6,}[0-9](?![^\s.,;:)])",
}
#: Texts that have a loose format but are no personal data.
LOOK_ALIKES = {
    "email": ["meet (at) noon", "talk [at] conference", "we (at) the", "open@3pm", "six@1.50", "root@localhost"],
    "phone": ["2024-01-15", "15.01.2024", "1/15/2024", "2024-01-15 10", "2024-01-15 10.30", "1995-2004", "12 500 000", "1 000 000 000",
              "250 000 000 000", "978-3-16-148410-0", "3-16-148410-0", "3.14159265", "300.400.500.600", "10.0.19041.1234", "12345-6789",
              "20240115", "1234567890123456"],
}
_CONTEXT = 24
_HINTS = r"(?i)\b(?:tel|phone|call|mobile|fax|contact|mail|e-?mail|card|visa|account|ip|address|iban|ssn)\b"
#: What a number may start with or leave out: a country code and the zero before an area code.
_PREFIX = (r"^\(?(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})|1(?=[ .(-]))?"
           r"[ .(-]*0?")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _of_kind(spans: str, kind: int) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _valid(kind: str, span: Column) -> Column:
    text = span["match"]
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(_digits(text)).between(14, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(10, 15)
    return F.lit(True)


def _spans(text: str, kind: str, pattern: str) -> Column:
    """``kind, start, end, match, before, after`` of the non-overlapping matches, in characters.

    The text between the matches gives their places.
    """
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.array().cast("array<struct<kind: int, start: int, end: int, match: string, before: string, after: string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["match"])
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), begin.alias("start"), end.alias("end"), piece["match"].alias("match"),
                        F.right(piece["gap"], F.lit(_CONTEXT)).alias("before"), F.left(piece["next"], F.lit(_CONTEXT)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pieces = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match"),
                          F.slice(between, 2, F.size(matches)).alias("next"))
    return F.when(F.col(text).rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["spans"])).otherwise(none)


FEATURES = ["digits", "groups", "first", "longest", "last", "ending", "hint"]


def _feature_values(rows: DataFrame) -> DataFrame:
    """One column for each of the features of ``rows(kind, match, hint)``, which are the same for the strict and the loose way to write a thing.

    Numbers count by their groups of digits behind country code and zero,
    addresses by the letters that end their domain.
    """
    phone = F.col("kind") == KINDS.index("phone")
    groups = F.transform(F.regexp_extract_all(F.regexp_replace("match", _PREFIX, ""), F.lit("[0-9]+"), F.lit(0)), F.length)
    rows = rows.withColumn("sizes", F.when(phone, groups).otherwise(F.array().cast("array<int>")))
    values = {"digits": F.aggregate("sizes", F.lit(0), lambda a, b: a + b), "groups": F.size("sizes"), "first": F.get("sizes", F.lit(0)),
              "longest": F.array_max("sizes"), "last": F.try_element_at("sizes", F.lit(-1)),
              "ending": F.when(~phone, F.length(F.regexp_extract("match", r"[^.]\.([A-Za-z]{2,})$", 1))), "hint": F.col("hint").cast("int")}
    return rows.select("*", *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(f"f_{name}") for name, v in values.items()])


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features").transform(rows)


def _beside(others: Column, span: Column) -> Column:
    return ~F.exists(others, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))


def _examples(found: DataFrame) -> DataFrame:
    """``kind, known, features, size, weight`` of all base spans, and of proposals and look-alikes that hold none of their kind.

    Spans with the same features are one row, ``size`` of them, so every span
    counts and the rows stay few.  Some of the proposals are personal data
    that only the strict formats miss.  They weigh a quarter of the base
    spans in all, so that these prevail where both look the same.  Base spans
    and look-alikes also occur with a hint before them, as it may be rare
    beside strict formats.
    """
    parts = []
    for name in PROPOSALS:
        kind = KINDS.index(name)
        own = _of_kind("base", kind)
        others = F.filter(_of_kind("proposed", kind), partial(_beside, own))
        for known, spans, share in ((1.0, own, 1.0), (0.0, others, 0.25)):
            parts.append(found.select(F.explode(spans).alias("c")).select(
                "c.kind", "c.match", F.col("c.before").rlike(_HINTS).alias("hint"), F.lit(known).alias("known"), F.lit(share).alias("share")))
        made = found.sparkSession.range(1).select(F.lit(kind).alias("kind"), F.explode(F.array(*map(F.lit, LOOK_ALIKES[name]))).alias("match"))
        parts.append(made.select("*", F.lit(False).alias("hint"), F.lit(0.0).alias("known"), F.lit(0.75).alias("share")))
    values = [f"f_{name}" for name in FEATURES]
    rows = _feature_values(reduce(DataFrame.unionByName, parts)).groupBy("kind", "known", "share", *values).agg(F.count(F.lit(1)).alias("size"))
    rows = keep(rows, "examples")
    hinted = F.when(F.col("share") == 0.25, F.array("f_hint")).otherwise(F.array("f_hint", F.lit(1.0)))
    totals = rows.groupBy("kind", "share").agg(F.sum("size").alias("total"))
    rows = (rows.join(F.broadcast(totals), ["kind", "share"])
            .withColumn("weight", 1000 * F.col("share") * F.col("size") / F.col("total") / F.size(hinted)).withColumn("f_hint", F.explode(hinted)))
    return _assembled(rows).select("kind", "known", "features", "size", "weight")


def _find(docs: DataFrame) -> DataFrame:
    """``base`` (valid strict matches) and ``proposed`` (loose matches that overlap none or some of them)."""
    found = docs.select("id", "version", *[_spans("text", kind, p).alias(kind) for kind, p in FORMATS.items()],
                        *[_spans("text", kind, p).alias(f"loose_{kind}") for kind, p in PROPOSALS.items()])
    valid = [F.filter(kind, partial(_valid, kind)) for kind in KINDS]
    return found.select("id", "version", F.concat(*valid).alias("base"), F.concat(*[F.col(f"loose_{k}") for k in PROPOSALS]).alias("proposed"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind, joined by commas."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least_share: float = 0.05, seed: int = 0) -> DataFrame:
    """``id``, ``base`` and ``added`` spans of personal data in each text.

    Strict formats with their checks (number ranges, check digits) give the
    base spans, which always stay.  Loose formats propose more, such as
    numbers without a country code and addresses with "(at)".  Boosted trees
    learn from the base spans which proposals look like one that is written
    loosely.  A proposal beside all base spans is added when its probability
    reaches that of all but ``least_share`` of the base spans, and is over one half.

    All base spans and proposals train the trees and set these limits.  Kinds without a base span get no further ones.  Null and empty texts have
    no spans, and rows that repeat id and text get the same ones.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    found = keep(_find(texts), "spans")
    none = F.array().cast(found.schema["base"].dataType)
    examples = keep(_examples(found), "training")
    if examples.where("known = 1").isEmpty():
        return found.select("id", "base", none.alias("added"))
    trees = GBTClassifier(labelCol="known", featuresCol="features", weightCol="weight", maxIter=10, maxDepth=4, seed=seed).fit(examples)
    likely = vector_to_array("probability")[1]
    least = dict(trees.transform(examples.where("known = 1")).groupBy("kind").agg(F.percentile(likely, least_share, F.col("size"))).collect())
    enough = reduce(lambda a, kind: a.when(F.col("kind") == kind, likely >= least[kind]), least, F.when(F.lit(False), False)).otherwise(False)
    beside = F.filter("proposed", partial(_beside, F.col("base")))
    proposed = found.select("id", "version", F.explode(beside).alias("c")).distinct()
    proposed = _assembled(_feature_values(proposed.select("*", "c.kind", "c.match", F.col("c.before").rlike(_HINTS).alias("hint"))))
    added = trees.transform(proposed).where((likely > 0.5) & enough).groupBy("id", "version").agg(F.collect_list("c").alias("added"))
    added = keep(added.withColumnsRenamed({"id": "_id", "version": "_version"}), "added")
    return (found.join(added, F.col("id").eqNullSafe(F.col("_id")) & (F.col("version").eqNullSafe(F.col("_version"))), "left")
            .select("id", "base", F.coalesce("added", none).alias("added")))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: base spans of each kind, their digest, and all spans."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    counts = [F.size(_of_kind("base", i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "added")).alias("spans"))
