"""adverselens: drug-safety report analytics on Spark.

The package turns landed adverse-event report tables into cleaned,
de-duplicated tables, resolves free-text drug names to vocabulary
concepts, profiles and validates the result, and computes
disproportionality statistics, empirical Bayes shrinkage, drug-event
graph link scores and doubly robust effect estimates.  Every operator is
a function of DataFrames (or Columns) so that Catalyst plans the whole
job; paths and thresholds are parameters.
"""

__version__ = "0.1.0"
