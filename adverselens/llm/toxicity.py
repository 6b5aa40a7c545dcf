"""Scores texts for toxicity with a classifier trained on weak labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adverselens.llm.tables import packed, read_table
from adverselens.llm.words import ALPHANUMERIC, Words, text_blocks

#: Common English insults; each is a voter in every corpus, labelled or not.
INSULTS = ["asshole", "bastard", "bitch", "clown", "crap", "cunt", "disgusting", "dumb", "fool", "garbage", "idiot",
           "idiots", "imbecile", "jerk", "loser", "losers", "moron", "morons", "pathetic", "scum", "shit", "stupid",
           "trash", "ugly", "vermin", "worthless"]
#: Besides whole words, the first bytes of longer words are voters, as inflected forms share them.
STEM_BYTES = (4, 5, 6)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, term code) of every word and stem of a block of texts."""
    words = Words(data, offsets, ALPHANUMERIC)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.offsets))
    texts, codes = [text], [words.codes]
    for size in STEM_BYTES:
        long = words.ends - words.starts > size
        texts.append(text[long])
        codes.append(words.span_codes(words.starts[long], words.starts[long] + size) ^ np.uint64(size))
    return np.concatenate(texts), np.concatenate(codes)


def _distinct_terms(column: pa.Array) -> pa.Array:
    ends, found = [0], []
    for _, data, offsets in text_blocks(column):
        texts, codes = _terms(data, offsets)
        for i in np.split(codes[(order := np.argsort(texts, kind="stable"))],
                          np.searchsorted(texts[order], np.arange(1, len(offsets) - 1))):
            found.append(np.unique(i))
            ends.append(ends[-1] + len(found[-1]))
    values = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _votes(column: pa.Array, voters: np.ndarray, insults: np.ndarray) -> np.ndarray:
    """Which voters (sorted codes) find their term, one row for each text; the last voter finds any insult."""
    rows = [np.zeros((0, len(voters) + 1), bool)]
    for _, data, offsets in text_blocks(column):
        texts, codes = _terms(data, offsets)
        at = np.minimum(np.searchsorted(voters, codes), len(voters) - 1)
        hit = voters[at] == codes
        votes = np.zeros((len(offsets) - 1, len(voters) + 1), bool)
        votes[texts[hit], at[hit]] = True
        votes[:, -1] = votes[:, :-1][:, insults].any(axis=1)
        rows.append(votes)
    return np.concatenate(rows)


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from a generative model of all votes.

    The true class is hidden.  Each voter fires at its own rate in either
    class, and a human label is one more, mostly right voter.  Expectation
    and maximisation alternate.  Voters whose errors go together (a word and
    its stem) would count double, so each one's evidence is divided by how
    much of it the others repeat, measured by the correlation that is left
    within the classes.
    """
    x = votes.astype(np.float32)
    posterior = np.where(labels > 0, 0.95, 0.05)
    error = 0.05
    for _ in range(rounds):
        sizes = np.array([(1 - posterior).sum(), posterior.sum()]) + 1
        rates = np.stack([(1 - posterior) @ x, posterior @ x])
        rates = (rates + 0.1) / (sizes[:, None] + 0.2)
        rest = x - ((1 - posterior)[:, None] * rates[0] + posterior[:, None] * rates[1])
        rest /= np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
        repeated = ((rest.T @ rest / max(1, len(x))) ** 2).sum(axis=0).clip(1)
        evidence = np.log(rates[1] / rates[0]) / repeated
        silence = np.log((1 - rates[1]) / (1 - rates[0])) / repeated
        prior = np.log(sizes[1] / sizes[0])
        human = np.log((1 - error) / error) * np.where(labels > 0, 1, -1)
        odds = prior + x @ (evidence - silence) + silence.sum() + human
        posterior = 1 / (1 + np.exp(-odds.clip(-30, 30)))
        error = float(np.abs(posterior - labels).mean().clip(0.001, 0.2))
    return posterior


def fit_linear(votes: np.ndarray, targets: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the intercept."""
    x = np.hstack([votes, np.ones((len(votes), 1))]).astype(np.float32)
    norm = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        norm = x.T @ (x @ norm)
        norm /= np.linalg.norm(norm)
    rate = 1 / (0.25 * np.linalg.norm(x @ norm) ** 2 / len(x) + penalty)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        gradient = x.T @ (1 / (1 + np.exp(-(x @ ahead).clip(-30, 30))) - targets) / len(x) + penalty * ahead
        last, weights = weights, ahead - rate * gradient
        ahead = weights + step / (step + 3) * (weights - last)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, max_voters: int = 400,
                 held_out: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Voters (sorted term codes), which are insults, and the weights, learned from labelled texts.

    Of the labels whose id has a CRC-32 that ``held_out`` does not divide, at
    most ``max_labels`` are used, taken in hash order.  Their texts propose
    the ``max_voters`` terms that tell the classes apart best; the fixed
    insults vote as well.  Without usable labels only the insults count.
    """
    usable = (labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("double").alias("toxic")).dropna()
              .where(F.crc32(F.col("id").cast("string")) % held_out != 0)
              .groupBy("id").agg(F.round(F.avg("toxic")).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labels))
    sample = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(usable), "id")
    terms = (sample.select("toxic", F.explode(F.arrow_udf(_distinct_terms, "array<bigint>")("text")).alias("term"))
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")).where("toxic >= 3"))
    toxic, texts = usable.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, texts = toxic or 0, texts or 0
    clean_rate = (F.col("texts") - F.col("toxic") + 0.5) / (texts - toxic + 1)
    toxic_rate = (F.col("toxic") + 0.5) / (toxic + 1)
    gain = F.col("toxic") * F.log(toxic_rate / clean_rate)
    chosen = terms.where(toxic_rate > 4 * clean_rate).orderBy(gain.desc(), "term").limit(max_voters).select("term").collect()

    data = np.frombuffer("".join(INSULTS).encode(), np.uint8)
    insults = Words(data, np.cumsum([0, *map(len, INSULTS)]), ALPHANUMERIC).codes
    voters = np.unique(np.concatenate([insults, np.array([r[0] for r in chosen], np.int64).view(np.uint64)]))
    insults = np.isin(voters, insults)

    def fired(column: pa.Array) -> pa.Array:
        return pa.array([np.flatnonzero(row) for row in _votes(column, voters, insults)], pa.list_(pa.int32()))

    rows = sample.select("toxic", F.arrow_udf(fired, "array<int>")("text").alias("voters")).collect()
    votes, given = np.zeros((len(rows), len(voters) + 1), bool), np.array([r[0] for r in rows], float)
    for vote, (_, hits) in zip(votes, rows, strict=True):
        vote[hits] = True
    if not 0 < given.sum() < len(given):
        return voters, insults, np.concatenate([np.zeros(len(voters)), [4.0, -2.0]])
    return voters, insults, fit_linear(votes, label_posteriors(votes, given))


def score_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", **fit) -> DataFrame:
    """``row`` (all columns as they came) and ``score``, the probability that the text is toxic.

    Only the text decides the score.  Null and empty texts have no terms and
    get the score of a text in which no voter fires.  Labels with a null id
    or value are left out, and repeated ones count by their rounded mean.
    """
    voters, insults, weights = fit_toxicity(docs, labels, **fit)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-(_votes(texts, voters, insults) @ weights[:-1] + weights[-1]))), pa.float64())

    rows = packed(docs)
    return rows.select("row", F.arrow_udf(score, "double")(F.col("row").getField(text_col)).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with their columns as they came."""
    return score_toxicity(docs, labels, text_col).where(F.col("score") < threshold).select("row.*")


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: whether its label was held out, the toxicity score, and the prediction."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, read_table(spark, sf_dir, "labels")).select(
        "row.doc_id", (F.crc32(F.col("row.doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
