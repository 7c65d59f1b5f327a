"""Rates at which to draw documents so that a corpus meets target weights.

Domains are soft: a classifier learned from labelled documents gives each document a probability
for every domain. Drawing document d at rate r(d) yields, in expectation,
sum of r(d) * tokens(d) * P(k | d) tokens of domain k. Projected-gradient least squares fits rates
of at least zero for which these totals match the targets.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text import WHITE_SPACE


def _words(documents: DataFrame) -> DataFrame:
    """(doc_id, word) for every word; a document without words has one row with an empty word."""
    text = F.lower(F.btrim(F.coalesce(F.col("text"), F.lit("")), F.lit(WHITE_SPACE)))
    return documents.select("doc_id", F.explode(F.split(text, "[\\x20\\x09-\\x0D]+")).alias("word"))


def word_likelihoods(documents: DataFrame, labelled: DataFrame, domains: list[str], sample: int,
                     vocabulary: int) -> tuple[DataFrame, list[float]]:
    """Naive Bayes from labelled documents: (word, weights) and the domains' log priors.

    ``weights`` holds the log-likelihood of the word in each domain. Only the ``vocabulary`` words
    that most documents of the sample use are kept.
    """
    chosen = labelled.where(F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    words = _words(documents.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")) \
        .join(F.broadcast(chosen), "doc_id").where(F.col("word") != "")
    each = [F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)]
    top = words.groupBy("word").agg(F.count("*").alias("n"), *each).orderBy(F.desc("n"), "word").limit(vocabulary).checkpoint()
    totals = top.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in range(len(domains))], F.count("*")).first()
    docs = {r.domain: r["count"] for r in chosen.groupBy("domain").count().collect()}
    priors = [float(np.log((docs.get(d, 0) + 1) / (sum(docs.values()) + len(domains)))) for d in domains]
    weights = F.array(*[F.log((F.col(f"n{k}") + 1) / F.lit(float(totals[k] + totals[-1] + 1))) for k in range(len(domains))])
    return top.select("word", weights.alias("weights")), priors


def domain_posteriors(documents: DataFrame, likelihoods: DataFrame, priors: list[float]) -> DataFrame:
    """(doc_id, tokens, posterior): the number of words and a probability for each domain."""
    # The likelihoods are one row for each word of the bounded vocabulary.
    scored = _words(documents).join(F.broadcast(likelihoods), "word", "left").groupBy("doc_id").agg(
        F.count_if(F.col("word") != "").alias("tokens"),
        *[F.coalesce(F.sum(F.col("weights")[k]), F.lit(0.0)).alias(f"s{k}") for k in range(len(priors))])
    scores = F.array(*[F.col(f"s{k}") + p for k, p in enumerate(priors)])
    odds = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    return scored.select("doc_id", "tokens", scores.alias("scores")).select("doc_id", "tokens", odds.alias("odds")) \
        .select("doc_id", "tokens", F.transform(
            "odds", lambda o: o / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)).alias("posterior"))


def fit_rates(members: DataFrame, shares: list[float], rounds: int = 50, tolerance: float = 1e-6) -> Column:
    """The rate of each row of ``members`` (tokens, posterior) as an expression over it.

    Minimises the squared distance of the expected domain totals from ``shares`` of all tokens,
    subject to rates of at least zero, starting from one copy of everything. Each round is one
    distributed sum; the gradient is scaled by the domains' overlap, which makes a full
    step safe, and by a document's length, so that long and short documents are treated alike.
    """
    n = len(shares)
    p = [F.col("posterior")[k] for k in range(n)]
    overlap = members.agg(*[F.coalesce(F.sum(F.col("tokens") * p[a] * p[b]), F.lit(0.0)) for a in range(n) for b in range(n)]).first()
    inverse = np.linalg.pinv(np.array(overlap, float).reshape(n, n), hermitian=True, rcond=1e-9)
    target = np.array(shares) * sum(overlap)
    steps: list[list[float]] = []
    rate = F.lit(1.0)
    for _ in range(rounds):
        totals = np.array(members.agg(*[F.coalesce(F.sum(F.col("tokens") * rate * q), F.lit(0.0)) for q in p]).first(), float)
        missing = target - totals
        step = inverse @ missing
        if np.abs(missing).max(initial=0) <= tolerance * max(1.0, target.sum()) or np.abs(step).max(initial=0) < 1e-9:
            break
        steps.append(step.tolist())
        rate = F.aggregate(F.array(*[F.array(*map(F.lit, s)) for s in steps]), F.lit(1.0), lambda r, s: F.greatest(
            F.lit(0.0), r + reduce(lambda a, b: a + b, [s[k] * p[k] for k in range(n)])))
    return rate


def mix_to_targets(documents: DataFrame, labelled: DataFrame, targets: dict[str, float],
                   sample: int = 5000, vocabulary: int = 2000) -> DataFrame:
    """Per doc_id of ``documents`` (doc_id, text): tokens, posterior (a map by domain) and rate.

    ``labelled`` (doc_id, domain) teaches the classifier, from at most ``sample`` documents with the smallest
    hashed ids and ``vocabulary`` words; ``targets`` gives each domain its share of all tokens and is
    scaled to sum to one. A rate is the expected number of copies to draw. If a domain has no tokens, its
    target cannot be met and the others come as near as least squares allow. Texts without words have no tokens, the
    domains' priors as posterior and the matching rate. Rows that share a doc_id
    are one document; other columns are ignored; an empty table gives an empty result.
    """
    domains = sorted(targets)
    shares = [targets[d] / sum(targets.values()) for d in domains]
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labelled = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("domain").cast("string").alias("domain"))
    likelihoods, priors = word_likelihoods(documents, labelled, domains, sample, vocabulary)
    members = domain_posteriors(documents, likelihoods, priors).checkpoint()
    return members.withColumn("rate", fit_rates(members, shares)).select(
        "doc_id", "tokens", F.map_from_arrays(F.array(*map(F.lit, domains)), "posterior").alias("posterior"), "rate")
