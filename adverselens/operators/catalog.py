"""Reference sources: the drug catalog and the published drug-pair statistics.

The catalog lists drugs with their groups (approved, withdrawn, ...), ATC
class codes and known interactions; the drug-pair table publishes report
cells and a PRR per (drug, drug, condition).  Both are joined to the
reports through ingredient concept ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import canonical_id

ID_COLUMN_MARKERS = ("rxcui", "rxnorm", "rxnorn")


def approved_drug_classes(catalog: DataFrame) -> DataFrame:
    """Approved drugs and their ATC codes, one row per distinct code (null if none)."""
    approved = catalog.where(F.array_contains(F.col("groups"), "approved"))
    codes = F.array_distinct(F.coalesce(F.col("atc_codes"), F.array().cast("array<string>")))
    return approved.select("drugbank_id", "name", "rxcui",
                           F.explode_outer(codes).alias("atc_code"))


def catalog_interactions(catalog: DataFrame) -> DataFrame:
    """Known interactions as unordered pairs of catalog ids.

    ``n_listed`` counts how many of the two drugs list the other;
    ``description`` is the listing of ``drug_a`` when there is one, else
    that of ``drug_b`` (the smallest text when a drug lists an id twice).
    """
    listed = (catalog.select(F.col("drugbank_id").alias("src"),
                             F.explode("interactions").alias("i"))
                     .select("src", F.col("i.drugbank_id").alias("dst"),
                             F.col("i.description").alias("description"))
                     .where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))))
    by_lister = listed.groupBy("src", "dst").agg(F.min("description").alias("description"))
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    return (by_lister.groupBy(a.alias("drug_a"), b.alias("drug_b"))
                     .agg(F.count(F.lit(1)).cast("int").alias("n_listed"),
                          F.min_by(F.col("description"), (F.col("src") != a).cast("int")).alias("description")))


def id_columns(df: DataFrame) -> list[str]:
    """Columns whose lower-cased name marks a concept id."""
    return [c for c in df.columns if any(m in c.lower() for m in ID_COLUMN_MARKERS)]


def distinct_ids(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null canonical ids over several columns (``drug_rxcui``)."""
    ids = df.select(F.explode(F.array(*[F.col(c).cast("string") for c in columns])).alias("raw"))
    return (ids.where(F.col("raw").isNotNull())
               .select(canonical_id(F.col("raw")).alias("drug_rxcui")).distinct())


def map_ids_to_ingredient(pairs: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Every distinct drug id of the pair table mapped to its ingredient (or itself)."""
    cols = id_columns(pairs)
    if not cols:
        return pairs.sparkSession.createDataFrame([], "drug_rxcui string, ingredient_rxcui string")
    ids = distinct_ids(pairs, cols)
    return (ids.join(ingredients.withColumnRenamed("rxcui", "drug_rxcui"), "drug_rxcui", "left")
               .select("drug_rxcui",
                       F.coalesce(F.col("ingredient_rxcui"), F.col("drug_rxcui")).alias("ingredient_rxcui")))


def id_mapping_stats(mapping: DataFrame) -> DataFrame:
    """Ids, distinct ingredients, and the percentage that map to themselves."""
    agg = mapping.agg(F.count(F.lit(1)).alias("n_ids"),
                      F.count_distinct("ingredient_rxcui").alias("n_ingredients"),
                      F.count_if(F.col("ingredient_rxcui") == F.col("drug_rxcui")).alias("n_self"))
    pct = F.when(F.col("n_ids") > 0, F.bround(F.col("n_self") * 100.0 / F.col("n_ids"), 2)).otherwise(0.0)
    return agg.select(F.col("n_ids").cast("bigint"), F.col("n_ingredients").cast("bigint"),
                      pct.alias("pct_self"))


def crosscheck_pair_prr(pairs: DataFrame) -> DataFrame:
    """Recompute PRR and its error from the published cells and compare.

    ``prr_calc = (a/(a+b)) / (c/(c+d))``; ``rel_diff = |prr - prr_calc| / prr_calc``;
    ``error_calc = sqrt(1/a - 1/(a+b) + 1/c - 1/(c+d))``; null where undefined.
    """
    a, b, c, d = (F.col(x).cast("double") for x in ("a", "b", "c", "d"))
    def div(n, m):
        return F.when(m != 0, n / m)
    calc = div(div(a, a + b), div(c, c + d))
    calc = F.when((c != 0) & (c + d != 0) & (a + b != 0), calc)
    rel = F.when(calc != 0, F.abs(F.col("prr") - calc) / calc)
    var = div(F.lit(1.0), a) - div(F.lit(1.0), a + b) + div(F.lit(1.0), c) - div(F.lit(1.0), c + d)
    err = F.when(var >= 0, F.sqrt(var))
    return pairs.select(F.col("drug1_rxcui"), F.col("drug2_rxcui"), F.col("condition_meddra_id"),
                        F.col("prr"), calc.alias("prr_calc"), rel.alias("rel_diff"),
                        err.alias("error_calc"))
