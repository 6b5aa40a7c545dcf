"""Each text operator against a plain version, on small made-up rows with odd cases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adverselens.llm import (contamination, fingerprints, html_text, line_dedup, mixing, near_duplicates, personal_data,
                             repeated_passages, toxicity, url_rules)

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards quietly mix boxes of liquid amber near old stone".split()


def prose(seed: int, size: int) -> str:
    return " ".join(f"{WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)]}{(seed * i) % 13}" for i in range(size))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared lines and passages, null and empty texts, a repeated row, and clashing columns."""
    line = "This line is a notice that very many of the documents repeat."
    passage = prose(99, 60)
    texts = {i: prose(i, 30 + i) for i in range(1, 20)}
    texts |= {20 + i: f"{prose(50 + i, 20)}\n  {line.upper() if i % 2 else line}\t\n{prose(70 + i, 9)}" for i in range(7)}
    texts |= {30: prose(5, 35), 31: prose(5, 35) + " end", 32: prose(5, 33), 33: f"x {passage} y", 34: f"{passage} é",
              35: "", 36: None, 37: " \n ", 38: "one two", 39: "ONE  two", 40: "a" * 450}
    rows = [(i, t, "en", f"s{i % 3}", 1, "x") for i, t in texts.items()]
    rows += [rows[3], (None, prose(5, 35), None, None, 1, "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int, component string")


def rows_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def test_repeated_lines(docs):
    holders = defaultdict(set)
    for i, text in set(rows_of(docs)):
        for line in text.split("\n"):
            holders[line.strip(" \t\n\r\x0b\x0c").lower()].add(-1 if i is None else i)
    got = line_dedup.drop_repeated_lines(docs).select("row.doc_id", "text", "n_dropped").collect()
    assert len(got) == docs.count()
    for i, text, dropped in got:
        lines = dict(rows_of(docs))[i].split("\n")
        stay = [x for x in lines if len(k := x.strip(" \t\n\r\x0b\x0c").lower()) < 40 or len(holders[k]) < 5 or max(holders[k]) == i]
        assert ((text or ""), dropped) == ("\n".join(stay), len(lines) - len(stay))
    assert sum(r["n_dropped"] for r in got) == 6


def test_near_duplicates(docs):
    sets = defaultdict(set)
    for i, text in rows_of(docs):
        words = text.encode().lower().split()
        if i is not None and words:
            sets[i] |= {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    lowest = {i: i for i, _ in rows_of(docs) if i is not None}
    for _ in lowest:
        for a in sets:
            for b in sets:
                if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = {r["id"]: r["component"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == lowest and len(set(got.values())) < len(got)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, *lowest.values()}


def test_near_duplicates_in_a_large_group(spark):
    """Made-up copies of texts of all sizes, changed so much that their similarities lie on both sides of 0.75."""
    rng = random.Random(5)
    texts = []
    for size, copies in ((8, 40), (60, 60), (170, 120), (900, 40)):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        notice = base[:size // 3]
        texts.append(" ".join(base))
        for _ in range(copies):
            share = rng.choice((0.005, 0.02, 0.03, 0.05, 0.08))
            texts.append(" ".join(rng.choice(WORDS) if rng.random() < share else w for w in base))
        texts += [" ".join(notice + [f"w{rng.randrange(10**6)}" for _ in range(size - len(notice))]) for _ in range(20)]
    rng.shuffle(texts)
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))})
    lowest = list(range(len(texts)))
    links = [(a, b) for a in range(len(texts)) for b in range(a)
             if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while any(lowest[a] != lowest[b] for a, b in links):
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for sample in (True, False):
        groups = near_duplicates.near_duplicate_groups(rows, sample=sample).collect()
        assert {r["id"]: (r["n_shingles"], r["component"]) for r in groups} == {i: (len(s), lowest[i]) for i, s in enumerate(sets)}


def test_contamination(spark, docs):
    bench = spark.createDataFrame([(1, prose(99, 40)), (2, "one two"), (3, None), (4, "..."), (2, "one two")], "item_id int, text string")
    got = {r["doc_id"]: r for r in contamination.mark_contamination(docs, bench, block_bytes=100)
           .select("row.doc_id", "n_words", "n_hit", "items", "contaminated").collect()}
    assert (got[33]["n_words"], got[33]["n_hit"], got[33]["items"], got[33]["contaminated"]) == (62, 40, ["1"], True)
    assert (got[39]["n_hit"], got[39]["items"]) == (2, ["2"])
    assert not got[35]["contaminated"] and not got[1]["contaminated"] and got[36]["n_words"] == 0


def test_benchmark_blocks_are_searched_one_at_a_time(spark, docs):
    items = spark.createDataFrame([(i, prose(i, 20)) for i in range(1, 12)] + [(50, prose(5, 35))], "item_id int, text string")
    whole, parts = (contamination.mark_contamination(docs, items, block_bytes=size) for size in (1 << 20, 500))
    assert parts._jdf.queryExecution().analyzed().toString().count("find(") == 1
    got, want = (sorted(map(str, x.collect())) for x in (parts, whole))
    assert got == want and sum("contaminated=True" in x for x in got) > 10


def test_repeated_passages(docs):
    texts = [(i, t.encode()) for i, t in rows_of(docs)]
    seen = Counter(t[k:k + 200] for _, t in texts for k in range(len(t) - 199))
    want = Counter()
    for i, t in texts:
        gone = {b for k in range(len(t) - 199) if seen[t[k:k + 200]] > 1 for b in range(k, k + 200)}
        want[i, bytes(c for b, c in enumerate(t) if b not in gone), len(gone)] += 1
    got = repeated_passages.remove_repeated_passages(docs).select("row.doc_id", "kept", "n_removed").collect()
    assert Counter((r[0], bytes(r[1]), r[2]) for r in got) == want
    assert next(r for r in got if r[0] == 40)["n_removed"] == 450


def test_mixing_meets_weights_and_budget(docs):
    used = mixing.mix_sources(docs, ("lang", "source"), {("en", "s0"): 2.0}, budget=600)
    got = {r["source"]: r["used"] for r in used.groupBy("row.source").agg(
        F.sum(F.col("n_tokens") * F.col("repeats") + F.col("tail_tokens")).alias("used")).collect()}
    # The source without a name has 35 tokens and supplies them four times; the others share the rest.
    assert got[None] == 140 and abs(got["s0"] - 230) <= 2 and abs(got["s1"] - 115) <= 2 and abs(got["s2"] - 115) <= 2


def test_mixing_leaves_out_weight_zero_and_counts_words(spark):
    texts = [("a", "x", "one two three"), ("a", "y", "\n\t"), ("a", "y", "\na b\t"), ("b", "x", "four five"), (None, "x", "six")]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id int, lang string, source string, text string")
    got = {r["doc_id"]: (r["n_tokens"], r["repeats"]) for r in
           mixing.mix_sources(rows, weights={("a", "x"): 0, ("b",): 0.0}, budget=12).select("row.doc_id", "n_tokens", "repeats").collect()}
    assert got == {0: (3, 0), 1: (0, 4), 2: (2, 4), 3: (2, 0), 4: (1, 4)}
    nothing = mixing.mix_sources(rows, weights={("a",): 0, ("b",): 0, ("c",): 0}, budget=12).where("row.lang is not null")
    assert nothing.where("repeats > 0 or tail_tokens > 0").isEmpty()


def test_fingerprints(docs):
    got = {r["id"]: r for r in fingerprints.edited_fingerprints(docs).collect()}
    assert got[5]["samples"] == got[30]["samples"] and got[36]["samples"] is None
    assert got[31]["near_next"] == 1 - sum(a != b for a, b in zip(got[31]["samples"], got[30]["samples"], strict=True)) / 32
    assert got[31]["near_next"] > 0.7 > got[10]["near_next"]


def test_url_rules(spark):
    urls = [None, "no scheme", "http://Example.COM/en/x?q#f", "http://a.www.example.com/en/", "http://x.net/es", "http://x.net/es/1",
            "http://notexample.com/en/", "http://com/", "https://example.org", "http://a.com b/"]
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, rule int")
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "host string, path string, verdict string")
    got = {r["url"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).select("row.url", "rule", "verdict").collect()}
    assert [got[u] for u in urls] == [
        (None, "allow"), (None, "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), (None, "allow"),
        ("net/es/", "block"), ("com/", "allow"), ("com/", "allow"), (None, "allow"), (None, "allow")]


def test_main_text_with_and_without_an_article(spark):
    frame = "<div class='x1'>Our fixed slogan</div><div class='x2'>{}</div><div>All rights belong to us</div>"
    pages = [(i, f"http://h.com/{i}", frame.format(f"Story <b>{i}</b>&amp;  more<p>Second part {i}")) for i in range(8)]
    pages += [(8, "http://g.com/", "<nav>Menu</nav><article><h1>Title</h1><p>Text<script>x</script> here</p>"
               "<div class=comments>Nice!</div></article><footer>End</footer>"), (9, None, None), (10, "http://g.com/", "")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(
        spark.createDataFrame(pages, "page_id int, url string, html string")).select("row.page_id", "text").collect()}
    assert got[3] == "Story 3& more\nSecond part 3" and got[8] == "Title\nText here" and got[9] == got[10] == ""


def main_texts(spark, pages):
    rows = spark.createDataFrame(pages, "page_id int, url string, html string")
    return {r["page_id"]: r["text"] for r in html_text.extract_main_text(rows).select("row.page_id", "text").collect()}


def test_template_within_articles_and_sections(spark):
    notice = "<article><p>{}</p><p>Read us every day</p></article>"
    pages = [(i, f"http://a.com/{i}", notice.format(prose(i, 9))) for i in range(8)]
    pages += [(20 + i, f"http://b.com/{i}", f"<div>{prose(i, 9)}</div><article>Teaser {i}</article><p>Our slogan</p>") for i in range(8)]
    parts = ["Sports", "Music", "Money"]
    pages += [(40 + i, f"http://c.com/{i}", f"<p>Daily</p><div>All {parts[i % 3]}</div><p>{prose(i, 9)}</p><div>More {parts[i % 3]}</div>")
              for i in range(18)]
    pages += [(60, "http://d.com/", f"<div>{prose(1, 30)}</div><article>Teaser</article>")]
    want = {i: prose(i, 9) for i in range(8)} | {20 + i: f"{prose(i, 9)}\nTeaser {i}" for i in range(8)}
    want |= {40 + i: prose(i, 9) for i in range(18)} | {60: prose(1, 30) + "\nTeaser"}
    assert main_texts(spark, pages) == want


def test_articles_within_named_layout_and_open_head(spark):
    article = f"<article><p>{prose(1, 20)}</p></article>"
    pages = [f"<div class='layout has-sidebar'><nav>Menu</nav>{article}</div>", f"<form><div>{prose(1, 20)}</div><p class=footer>End</p></form>",
             f"<html><head><meta charset=utf-8><title>T</title><body>{article}", f"<head><title>T</title><p>{prose(1, 20)}",
             f"{article}<div class=comments><article>{prose(2, 30)}</article></div>"]
    got = main_texts(spark, [(i, f"http://h{i}.com/", html) for i, html in enumerate(pages)])
    assert got == dict.fromkeys(range(5), prose(1, 20))


def test_personal_data(spark):
    # Invented addresses and numbers.
    text = "é me@ab.example.com, 10.2.3.4 and 300.1.1.1 or +1 (212) 555-0100; card 4111 1111 1111 1111 not 4111 1111 1111 1112"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string")
    got = {r["id"]: sorted((s["kind"], s["match"], text[s["start"]:s["end"]]) for s in r["base"])
           for r in personal_data.find_personal_data(rows).collect()}
    want = ["me@ab.example.com", "10.2.3.4", "4111 1111 1111 1111", "+1 (212) 555-0100"]
    assert got == {1: [(k, m, m) for k, m in enumerate(want)], 2: [], 3: []}


def test_long_runs_of_digits_and_domains(spark):
    # Made up for the test.
    rows = [(1, "1 " * 20_000 + "me@ab.example.com"), (2, "a@b" + ".c" * 20_000), (3, "+1" + " 2" * 20_000), (4, "1." * 20_000)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r["id"]: [s["match"] for s in r["base"]] for r in found.collect()} == {1: ["me@ab.example.com"], 2: [rows[1][1]], 3: [], 4: ["1.1.1.1"] * 5000}


def test_every_span_of_personal_data_trains(spark):
    # Invented numbers.
    docs = spark.range(6000).select("id", F.concat(F.lit("at +1 (212) 555-"), F.lpad(F.col("id").cast("string"), 4, "0")).alias("text"), "id")
    found = personal_data._find(docs.toDF("id", "text", "version"))
    sizes = personal_data._examples(found).where("known = 1").select("size").collect()
    assert [r["size"] for r in sizes] == [6000, 6000]


def test_loosely_written_personal_data(spark):
    # Invented addresses and numbers.
    strict = [(i, f"{prose(i, 6)} +1 ({200 + i}) 555-01{i:02} {prose(i, 3)} w{i}@mail{i % 7}.example.com end") for i in range(60)]
    other = [(100 + i, f"{prose(i, 5)} 20{i:02}-03-1{i % 9} {prose(i, 2)} {7 * i + 1000} 2000 3000 4000 and see you (at) home{i}") for i in range(60)]
    loose = {200: ["(212) 555-0100"], 201: ["212-555-0101", "jo.doe (at) acme.org"], 202: ["ann [at] example.com"], 203: ["1 (212) 555-0102"]}
    planted = [(i, "Please call or write " + " or ".join(x) + ", thanks.") for i, x in loose.items()]
    rows = spark.createDataFrame(strict + other + planted, "doc_id int, text string")
    got = {r["id"]: sorted(s["match"] for s in r["added"]) for r in personal_data.find_personal_data(rows).collect() if r["added"]}
    assert got == {i: sorted(x) for i, x in loose.items()}


def test_toxicity_on_held_out_texts(spark):
    # Invented insults mark the toxic class.
    rows = [(i, prose(i, 25) + (f" grobnik{i % 4} " if i % 3 == 0 else "") + prose(i + 1, 5)) for i in range(300)] + [(300, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(docs, labels).select("row.doc_id", "score").collect()
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in scored if r["doc_id"] < 300]
    assert len(scored) == 301 and sum(right) >= 0.97 * len(right)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert line_dedup.drop_repeated_lines(none).isEmpty() and near_duplicates.near_duplicate_groups(none).isEmpty()
    assert repeated_passages.remove_repeated_passages(none).isEmpty() and mixing.mix_sources(none).isEmpty()
    assert fingerprints.edited_fingerprints(none).isEmpty() and personal_data.find_personal_data(none).isEmpty()
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score_toxicity(none, labels).isEmpty()
    assert contamination.mark_contamination(none, spark.createDataFrame([], "item_id int, text string")).isEmpty()
