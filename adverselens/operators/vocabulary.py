"""Drug vocabulary: filtering, the name index and the ingredient map.

The vocabulary lists names of concepts (``rxcui``) in several sources
(``sab``) and term types (``tty``).  Names and concepts are many-to-many, so
two derived tables drive name resolution:

* the name index maps every lower-cased name to one concept, preferring
  ingredient-level term types, and
* the ingredient map maps every concept to an ingredient concept: itself
  when it has an ingredient (IN) row, else the ingredient whose IN name
  equals the concept's first name, else itself.

Both are one aggregation each; the vocabulary does not grow with report
volume, so these tables stay small next to the report tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_name

# Kept languages, suppression flags, sources and term types.
KEEP_LANGUAGES = ["ENG"]
KEEP_SUPPRESS = ["N", "O"]
KEEP_SOURCES = ["RXNORM", "MMSL"]
KEEP_TERM_TYPES = ["IN", "PIN", "MIN", "BN", "SY", "TMSY", "PSN"]

# Preference of term types when one name belongs to several concepts.
TERM_TYPE_PRIORITY = ["IN", "PIN", "MIN", "PSN", "SY", "BN", "TMSY"]

VOCAB_COLUMNS = ["rxcui", "lat", "sab", "tty", "str", "suppress", "str_lower"]


def filter_vocabulary(vocab: DataFrame) -> DataFrame:
    """English, unsuppressed names of the kept sources and term types, with ``str_lower``."""
    kept = vocab.where(F.col("lat").isin(*KEEP_LANGUAGES)
                       & F.col("suppress").isin(*KEEP_SUPPRESS)
                       & F.col("sab").isin(*KEEP_SOURCES)
                       & F.col("tty").isin(*KEEP_TERM_TYPES))
    return kept.withColumn("str_lower", clean_name(F.col("str")))


def load_vocabulary(vocab: DataFrame) -> DataFrame:
    """The filtered vocabulary in its loaded column order (duplicates kept)."""
    return filter_vocabulary(vocab).select(*VOCAB_COLUMNS)


def _numeric(c: Column) -> Column:
    """Numeric order key for digit ids; non-numeric ids sort last."""
    return c.try_cast("decimal(38,0)")


def _priority(tty: Column) -> Column:
    m = F.create_map(*[x for i, t in enumerate(TERM_TYPE_PRIORITY) for x in (F.lit(t), F.lit(i))])
    return F.coalesce(F.try_element_at(m, tty), F.lit(len(TERM_TYPE_PRIORITY)))


def _id_order(c: Column) -> Column:
    """Order ids numerically, then as text for ties and non-numeric ids."""
    n = _numeric(c)
    return F.struct(n.isNull().alias("non_numeric"), n.alias("n"), c.alias("s"))


def name_index(kept: DataFrame) -> DataFrame:
    """One concept per non-empty lower-cased name.

    The concept whose best term type ranks first wins; ties go to the
    numerically smallest id.  Returns ``str_lower, rxcui, tty``.
    """
    order = F.struct(_priority(F.col("tty")).alias("p"), _id_order(F.col("rxcui")).alias("id"))
    return (kept.where(F.col("str_lower") != "")
                .groupBy("str_lower")
                .agg(F.min_by(F.struct("rxcui", "tty"), order).alias("w"))
                .select("str_lower", F.col("w.rxcui").alias("rxcui"), F.col("w.tty").alias("tty")))


def ingredient_map(kept: DataFrame) -> DataFrame:
    """Every concept of the kept vocabulary mapped to an ingredient concept.

    A concept with an IN row maps to itself.  Any other takes its first
    name (the name of its row with the numerically smallest atom id) and
    maps to the smallest ingredient concept with that IN name, else to
    itself.  Brands therefore mostly map to themselves.
    """
    concepts = kept.groupBy("rxcui").agg(
        F.max(F.col("tty") == "IN").alias("is_ingredient"),
        F.min_by(F.col("str_lower"), _id_order(F.col("rxaui"))).alias("first_name"))
    ingredients = (kept.where(F.col("tty") == "IN")
                   .groupBy(F.col("str_lower").alias("first_name"))
                   .agg(F.min_by(F.col("rxcui"), _id_order(F.col("rxcui"))).alias("ing")))
    joined = concepts.join(ingredients, "first_name", "left")
    return joined.select(
        "rxcui",
        F.when(F.col("is_ingredient"), F.col("rxcui"))
         .otherwise(F.coalesce(F.col("ing"), F.col("rxcui"))).alias("ingredient_rxcui"))


def resolve_index(index: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Name index with each concept rolled up to its ingredient.

    Returns ``str_lower, concept, ingredient``.
    """
    return (index.join(ingredients, "rxcui", "left")
                 .select("str_lower", F.col("rxcui").alias("concept"),
                         F.coalesce(F.col("ingredient_rxcui"), F.col("rxcui")).alias("ingredient")))


def search_vocabulary(loaded: DataFrame, text: str, sab: str, tty: str) -> DataFrame:
    """Rows of one source and term type whose name contains ``text``, ignoring case."""
    return (loaded.where(F.upper(F.col("str")).contains(text.upper())
                         & (F.col("sab") == sab) & (F.col("tty") == tty))
                  .select("rxcui", "str", "sab", "tty"))
