"""Comparison with published statistics and known interactions, against plain counting in Python."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import oracle
from adverselens.functions.text import canonical_id, clean_name
from adverselens.plans import comparison, ingest, linking, names, signals
from adverselens.sources.tables import read_catalog, read_pair_effects, read_report


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    """Folder, current report ids, and the ingredients and terms of each report."""
    folder = oracle.data_dir(request.param)
    reports = {r[0] for r in ingest.ingest_demo(spark, folder).select("primaryid").collect()}
    drugs = (comparison.parse_child(read_report(spark, folder, "drug"), ["primaryid"]).where("role_cod is not null")
             .select("primaryid", clean_name(F.col("drugname")).alias("drugname_lower")))
    lookup = {r["drugname_lower"]: r["ingredient_rxcui"] for r in names.resolve_drug_names(spark, folder, drugs).collect()}
    ingredients, terms = defaultdict(set), defaultdict(set)
    for report, name in drugs.collect():
        if report in reports and lookup.get(name):
            ingredients[report].add(lookup[name])
    for report, term in ingest.ingest_reac(spark, folder).select("primaryid", clean_name(F.col("pt"))).collect():
        if term is not None:
            terms[report].add(term)
    return folder, reports, ingredients, terms


def test_published_pairs_beside_own_counts(spark, case):
    folder, reports, ingredients, terms = case
    mapping = {r[0]: r[1] for r in linking.normalize_pair_ids(spark, folder).collect()}
    want = []
    published = read_pair_effects(spark, folder).select(
        canonical_id(F.col("drug1_rxcui")), canonical_id(F.col("drug2_rxcui")), "condition_concept_name", "prr",
        clean_name(F.col("condition_concept_name")))
    for one, two, condition, prr, term in published.collect():
        one, two = mapping.get(one), mapping.get(two)
        own = (None,) * 5
        if one and two and one != two:
            both = {r for r in reports if {one, two} <= ingredients.get(r, set())}
            having = {r for r in reports if term in terms.get(r, ())}
            a, n_both, n_having = len(both & having), len(both), len(having)
            b, c = n_both - a, n_having - a
            d = len(reports) - a - b - c
            own = (a, b, c, d, (a / (a + b)) / (c / (c + d)) if a + b and c else None)
        want.append((one, two, condition, prr, *own))
    got = [tuple(r) for r in comparison.compare_pair_statistics(spark, folder).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_interaction_signals(spark, case):
    folder, reports, ingredients, terms = case
    joint, pairs, events = defaultdict(int), defaultdict(int), defaultdict(int)
    for report in reports:
        for term in terms.get(report, ()):
            events[term] += 1
        for pair in combinations(sorted(ingredients.get(report, ())), 2):
            pairs[pair] += 1
            for term in terms.get(report, ()):
                joint[(*pair, term)] += 1
    concept = {r[0]: r[1] for r in names.ingredient_map(spark, folder).collect()}
    catalog = read_catalog(spark, folder).collect()
    by_id = {r["drugbank_id"]: concept.get(r["rxcui"], r["rxcui"]) for r in catalog}
    known = {frozenset((by_id[r["drugbank_id"]], by_id.get(i["drugbank_id"]))) for r in catalog for i in r["interactions"]}
    want = {}
    for (one, two, term), a in joint.items():
        b, c = pairs[one, two] - a, events[term] - a
        d = len(reports) - a - b - c
        if a >= 3 and a * (c + d) > 2 * c * (a + b):
            want[one, two, term] = (a, b, c, d, (a / (a + b)) / (c / (c + d)) if c else None, frozenset((one, two)) in known)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in comparison.interaction_signals(spark, folder).collect()}
    assert got == want


def test_signal_tables_refer_to_each_other(spark, data_root, tmp_path):
    folder = oracle.data_dir("sf0.001")
    returned = linking.export_signal_tables(spark, folder, out_dir=str(tmp_path))
    stored = {n: spark.read.parquet(f"{tmp_path}/{n}.parquet").collect()
              for n in ("disproportionality", "link_scores", "validated_pairs")}
    exact = {(r["drug_name"], r["event_name"]): r for r in signals.disproportionality_signals(spark, folder).collect()}
    assert returned.count() == len(exact) == len(stored["disproportionality"])
    for row in returned.collect():
        same = exact[row["drug_name"], row["event_name"]]
        for name in ("prr", "prr_lower95", "ror", "ror_lower95", "ebgm", "eb05"):
            assert (row[name] is None) == (same[name] is None)
            assert row[name] is None or abs(float(row[name]) - same[name]) <= 1e-4
    by_id = {n: {r["id"]: (r["drug_name"], r["event_name"]) for r in stored[n]} for n in ("disproportionality", "link_scores")}
    assert all(len(by_id[n]) == len(stored[n]) for n in by_id)
    assert stored["validated_pairs"]
    for row in stored["validated_pairs"]:
        pair = (row["drug_name"], row["event_name"])
        assert by_id["disproportionality"][row["disp_id"]] == by_id["link_scores"][row["gnn_id"]] == pair
