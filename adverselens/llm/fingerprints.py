"""Fingerprints of documents by consistent weighted sampling of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adverselens.llm.tables import keep, read_table

_SAMPLES = 32
_IDS_PER_BUCKET = 256


def _uniform(code: Column, part: int) -> Column:
    """One of three uniform numbers within (0, 1) from the bits of a hash."""
    return (F.shiftrightunsigned(code, 21 * part).bitwiseAND(0x1FFFFF) + 0.5) * F.lit(0.5**21)


def _sample(number: int) -> Column:
    """A word's bid for one sample: the smallest bid of a text wins.

    ``r`` and ``c`` are gamma variables and ``b`` is uniform, all fixed by the
    word.  The weight only counts in steps of ``r``, so small changes of it
    leave both step and bid as they are.  The upper bits of the result order
    the bids, the lower 32 name word and step.
    """
    one, two = F.xxhash64(F.lit(2 * number), "word"), F.xxhash64(F.lit(2 * number + 1), "word")
    r = -F.log(_uniform(one, 0) * _uniform(one, 1))
    c = -F.log(_uniform(two, 0) * _uniform(two, 1))
    b = _uniform(one, 2)
    step = F.floor(F.col("log_weight") / r + b)
    order = ((F.log(c) - r * (step - b + 1)) * F.lit(2.0**22)).cast("long")
    return F.shiftleft(order, 32) + F.col("word").bitwiseXOR(F.shiftleft(step, 7)).bitwiseAND(0xFFFFFFFF)


def sample_words(texts: DataFrame, keys: list[str], samples: int = _SAMPLES) -> DataFrame:
    """``keys, digest, samples`` of ``texts(keys, text)``: the winning word of each sample.

    A word weighs as often as it occurs.  Two texts agree in a sample with a probability equal to their generalised
    Jaccard similarity: the sum of the smaller weights over that of the larger
    ones.  ``samples`` is null for a text without words.

    The SHA-256 of the text takes the same way as the words, as four numbers
    marked 1 to 4, so that the text itself is read and shuffled only once.
    """
    digest = F.sha2("text", 256)
    parts = F.array(*[F.concat(F.lit(f"\0{i}"), F.substring(digest, 16 * i - 15, 16)) for i in range(1, 5)])
    terms = texts.select(*keys, F.explode(F.concat(parts, F.split(F.lower("text"), r"\s+"))).alias("term")).where("term != ''")
    marked = F.col("term").startswith("\0")
    words = terms.select(*keys, F.when(marked, F.substring("term", 2, 1).cast("int")).otherwise(0).alias("part"),
                         F.when(marked, F.conv(F.substring("term", 3, 16), 16, -10).cast("long")).otherwise(F.xxhash64("term")).alias("word"))
    weights = words.groupBy(*keys, "part", "word").agg(F.log(F.count(F.lit(1))).alias("log_weight"))
    bids = [F.min(F.when(F.col("part") == 0, _sample(i))).alias(f"s{i}") for i in range(samples)]
    numbers = [F.max(F.when(F.col("part") == i, F.col("word"))).alias(f"d{i}") for i in range(1, 5)]
    won = weights.groupBy(*keys).agg(*bids, *numbers)
    return won.select(*keys, F.concat(*[F.lpad(F.lower(F.hex(f"d{i}")), 16, "0") for i in range(1, 5)]).alias("digest"),
                      F.when(F.col("s0").isNotNull(), F.array(*[F.col(f"s{i}").bitwiseAND(0xFFFFFFFF) for i in range(samples)]))
                      .alias("samples"))


def likeness(left: Column, right: Column) -> Column:
    """Share of equal samples; two texts without words are alike, one without words is like no other."""
    equal = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)) / F.size(left)
    return F.when(left.isNull() & right.isNull(), 1.0).when(left.isNull() | right.isNull(), 0.0).otherwise(equal)


def fingerprint(samples: Column) -> Column:
    """The samples in hexadecimal digits; empty for a text without words."""
    return F.coalesce(F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), ""), F.lit(""))


def next_documents(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts(id, version, bucket)`` with the next by descending id, and the one that follows each bucket.

    The last text is followed by the first.  Ids are ordered within buckets of
    adjacent ids, and only the first of each bucket meets those of others.
    """
    place = F.struct("id", "version")
    heads = texts.groupBy("bucket").agg(F.max(place).alias("head"))
    order = Window.orderBy(F.col("bucket").desc())
    heads = keep(heads.select("bucket", F.coalesce(F.lead("head").over(order), F.max("head").over(Window.partitionBy()))
                              .alias("following")), "bucket_heads")
    inside = F.lead(place).over(Window.partitionBy("bucket").orderBy(F.col("id").desc(), F.col("version").desc()))
    rows = (texts.withColumn("next", inside).join(heads, "bucket").withColumn("next", F.coalesce("next", "following"))
            .select(*texts.columns, F.col("next.id").alias("next_id"), F.col("next.version").alias("next_version")))
    return rows, heads


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text, and of the text with its second half replaced by the start of the next document's.

    Returns ``id``, ``n_chars``, ``edited_sha256``, ``samples``,
    ``edited_samples``, ``near_edited`` and ``near_next``.  Ids are integers.
    Null texts are empty.  A null id comes after all others.  Rows that repeat
    id and text get equal results, and a single document is followed by itself.
    """
    last = -(1 << 63)
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    docs = docs.withColumns({"version": F.xxhash64("text"), "bucket": F.floor(F.col("id") / _IDS_PER_BUCKET)})
    key = ["id", "version"]
    sizes = docs.groupBy(*key, "bucket", F.length("text").cast("long").alias("n_chars")).agg(F.count(F.lit(1)).alias("copies"))
    follows, heads = next_documents(keep(sizes, "sizes"))
    follows = keep(follows, "following")

    # Each bucket also gets the text that follows it, so that one shuffle brings every text to the next one.
    heads = heads.select("bucket", "following.*").withColumnRenamed("bucket", "before")
    ends = docs.join(heads, key).select("before", "text").distinct()
    ends = keep(ends.select(F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("version"), F.col("before").alias("bucket"), "text"),
                "bucket_ends")
    order = Window.partitionBy("bucket").orderBy(F.col("id").desc(), F.col("version").desc())
    place = F.struct("id", "version")
    rows = (docs.select("id", "version", "bucket", "text").unionByName(ends)
            .withColumn("repeat", F.coalesce(F.lag(place).over(order) == place, F.lit(False))).where("not repeat")
            .withColumn("next", F.lead("text").over(order)).where("id is not null"))
    half = F.expr("cast(length(text) div 2 as int)")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next", half))
    both = F.array(F.struct(F.lit(0).alias("side"), F.col("text")), F.struct(F.lit(1).alias("side"), edited.alias("text")))
    key = ["bucket", *key]
    sampled = (sample_words(rows.select(*key, F.inline(both)), [*key, "side"]).groupBy(*key)
               .agg(*[F.max(F.when(F.col("side") == side, F.col(c))).alias(name) for side, c, name in
                      ((0, "samples", "samples"), (1, "samples", "edited_samples"), (1, "digest", "edited_sha256"))]).drop("bucket"))
    sampled = keep(sampled, "samples")
    following = sampled.select(F.col("id").alias("next_id"), F.col("version").alias("next_version"), F.col("samples").alias("next_samples"))
    return (follows.join(sampled, ["id", "version"]).join(following, ["next_id", "next_version"])
            .withColumn("near_edited", likeness(F.col("samples"), F.col("edited_samples")))
            .withColumn("near_next", likeness(F.col("samples"), F.col("next_samples")))
            .select(F.expr(f"explode(array_repeat(nullif(id, {last + 1} - 1), cast(copies as int)))").alias("id"), "n_chars", "edited_sha256",
                    "samples", "edited_samples", "near_edited", "near_next"))


def fingerprint_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: fingerprints of its text and its edited text, and how like they are to each other and the next."""
    return edited_fingerprints(read_table(spark, sf_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", fingerprint(F.col("samples")).alias("fingerprint"),
        fingerprint(F.col("edited_samples")).alias("edited_fingerprint"), "near_edited", "near_next")
