"""Mixes sources to target weights under a token budget."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adverselens.llm.tables import keep, packed, read_table

#: Target shares of the languages; the sources of a language share equally.
LANGUAGE_WEIGHTS = {("en",): 0.4, ("de",): 0.2, ("es",): 0.2, ("fr",): 0.2}
_DOCUMENTS_PER_BUCKET = 1000


def token_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
                  budget: int | None, max_epochs: int, default_weight: float = 1.0) -> DataFrame:
    """``leaves`` with ``budget``, the tokens each leaf of the source tree supplies.

    The budget flows down the tree.  The children of a node share what it gets
    by weight; a child without enough tokens gives what it lacks to its
    siblings, and only what the whole subtree lacks goes to the siblings of
    its ancestors.  A leaf supplies its tokens at most ``max_epochs`` times, and
    none below a path of weight 0.
    """
    spark = leaves.sparkSession
    total = F.lit(budget).cast("double") if budget is not None else F.sum("tokens").over(Window.partitionBy())
    nodes = leaves.withColumn("share", total.cast("double")).withColumn("most", F.col("tokens").cast("double") * max_epochs)
    for path in (path for path, weight in weights.items() if not weight):
        below = reduce(Column.__and__, [F.col(c).cast("string").eqNullSafe(F.lit(name)) for c, name in zip(levels, path)])
        nodes = nodes.withColumn("most", F.when(below, 0.0).otherwise(F.col("most")))
    for depth in range(1, len(levels) + 1):
        parent, own = list(levels[:depth - 1]), list(levels[:depth])
        given = [(*path, float(w)) for path, w in weights.items() if len(path) == depth]
        children = nodes.groupBy(own).agg(F.first("share").alias("share"), F.sum("most").alias("can"))
        if given:
            names = [f"_{i}" for i in range(depth)]
            table = spark.createDataFrame(given, ", ".join(f"{n} string" for n in names) + ", weight double")
            same = [children[c].cast("string") == table[n] for c, n in zip(own, names, strict=True)]
            children = children.join(F.broadcast(table), same, "left").drop(*names)
        else:
            children = children.withColumn("weight", F.lit(None).cast("double"))
        children = children.withColumn("weight", F.coalesce("weight", F.lit(default_weight)))
        # Children that run short come first.  What the others get for each unit of weight is the largest
        # quotient of the budget and the weight that are left at any child.
        order = Window.partitionBy(*parent).orderBy(F.try_divide("can", "weight").asc_nulls_last(), *own)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        after = order.rowsBetween(0, Window.unboundedFollowing)
        rate = F.try_divide(F.col("share") - F.coalesce(F.sum("can").over(before), F.lit(0.0)), F.sum("weight").over(after))
        children = (children.withColumn("rate", rate)
                    .withColumn("rate", F.max("rate").over(Window.partitionBy(*parent)))
                    .select(*own, F.least("can", F.coalesce("rate", F.lit(0.0)) * F.col("weight")).alias("share")))
        nodes = _join_same(nodes.drop("share"), children, own)
    return nodes.select(*levels, "tokens", "documents", F.floor(F.col("share") + 1e-6).cast("long").alias("budget"))


def _join_same(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, null included, and keep the left keys."""
    right = right.select(*[F.col(k).alias(f"_same_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    condition = F.lit(True)
    for k in keys:
        condition = condition & F.col(k).eqNullSafe(F.col(f"_same_{k}"))
    return left.join(right, condition, how).drop(*[f"_same_{k}" for k in keys])


def _tokens(text: Column) -> Column:
    """Words between white space; null and blank texts have none."""
    text = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r"))
    return F.when(text == "", 0).otherwise(F.size(F.split(text, r"\s+"))).cast("long")


def mix_sources(docs: DataFrame, levels: Sequence[str] = ("lang", "source"),
                weights: Mapping[tuple[str, ...], float] | None = None, budget: int | None = None,
                max_epochs: int = 4, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often and how far each document is used so that sources meet their weights.

    ``levels`` are the columns of the source tree from the top; ``weights``
    maps paths in it to relative weights (others weigh 1).  The default budget
    is the number of tokens of the input.  A leaf runs through all its
    documents once per epoch, in an order drawn from ``seed``, and stops in
    its last epoch where its budget ends.

    Returns ``row`` (all columns as they came), ``n_tokens``, ``repeats``
    (whole uses) and ``tail_tokens``: in the last epoch the budget ends within
    this document, after so many tokens.  Documents without a use are
    returned too.  A null level is a source of its own, null and empty texts
    have no tokens, and rows that repeat id and text share one place in the
    order and what is left of the budget there.
    """
    names = [f"level{i}" for i in range(len(levels))]
    row = F.col("row")
    rows = packed(docs).select("row", *[row.getField(c).cast("string").alias(n) for c, n in zip(levels, names, strict=True)],
                               _tokens(row.getField(text_col)).alias("n_tokens"),
                               F.xxhash64(F.lit(seed), row.getField(id_col), row.getField(text_col)).alias("place"))
    places = keep(rows.drop("row"), "places")
    leaves = places.groupBy(names).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("documents"))
    leaves = keep(token_budgets(leaves, names, weights or {}, budget, max_epochs)
                  .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0))
                  .withColumn("left", F.col("budget") - F.col("epochs") * F.col("tokens"))
                  .withColumn("buckets", F.ceil(F.col("documents") / _DOCUMENTS_PER_BUCKET)), "leaves")

    # The place at which the last epoch ends: first its bucket, from sums per bucket, then the place in there.
    bucket = F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * F.col("buckets")).cast("long")
    placed = _join_same(places, leaves.select(*names, "left", "buckets"), names).withColumn("bucket", bucket)
    reached = Window.partitionBy(*names).orderBy("bucket")
    sums = placed.groupBy(*names, "left", "bucket").agg(F.sum("n_tokens").alias("sum"))
    ends = (sums.withColumn("before", F.sum("sum").over(reached) - F.col("sum"))
            .where("before <= left and left < before + sum").select(*names, "bucket", "before"))
    ends = keep(ends, "last_buckets")
    inside = _join_same(placed, ends, [*names, "bucket"]).groupBy(*names, "left", "before", "bucket", "place").agg(
        F.sum("n_tokens").alias("sum"))
    ends = (inside.withColumn("before", F.col("before") - F.col("sum")
                              + F.sum("sum").over(Window.partitionBy(*names, "bucket").orderBy("place")))
            .where("before <= left and left < before + sum")
            .select(*names, F.col("place").alias("end"), ((F.col("left") - F.col("before")) / F.col("sum")).alias("part")))
    plan = keep(_join_same(leaves.select(*names, "epochs"), ends, names, "left"), "mixing_plan")

    used = _join_same(rows, plan, names, "left")
    tail = F.when(F.col("place") == F.col("end"), F.floor(F.col("n_tokens") * F.col("part"))).otherwise(0)
    return used.select("row", "n_tokens",
                       (F.col("epochs") + F.coalesce(F.col("place") < F.col("end"), F.lit(False)).cast("long")).alias("repeats"),
                       F.coalesce(tail, F.lit(0)).cast("long").alias("tail_tokens"))


def mixing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its source, its tokens, and how often the mixture uses it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")
    return mix_sources(docs, weights=LANGUAGE_WEIGHTS).select(
        "row.doc_id", "row.lang", "row.source", "n_tokens", "repeats", "tail_tokens")
