"""Quality of documents: what a text shows, combined with what its site is known for.

A logistic model over text statistics gives each document's own evidence.  Sites form two
levels, a host and the paths below it.  Each host's share of good documents is estimated by
empirical Bayes: a beta prior fitted to all hosts pulls hosts with few documents towards the
global share, and each path is pulled towards its host in the same way.  A document's quality
adds the log odds of its path, relative to the global ones, to those of its text.

Statistics, scores and site figures are Spark expressions and combinable aggregates, so a
host may hold any share of the documents.  Only the logistic weights are fitted on the
driver, from the statistics of at most MAX_LABELS labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrack.llm.columns import without

MAX_LABELS = 20_000
BROADCAST_SITES = 500_000  # up to this many sites, of some 100 bytes each, go to every executor
KEPT_FROM = 0.5  # documents of at least this quality pass


def text_statistics(text: Column) -> list[Column]:
    """Shares that tell prose from repetition, shouting, tables and symbol noise; all 0 for
    an empty text."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(F.trim(text), r"\s+")
    count = F.greatest(F.size(words), F.lit(1))
    symbols = F.length(text) - F.length(F.translate(text, "%$#&*|!<>{}[]=+~^@\\_", ""))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [
        symbols / chars,
        capitals / chars,
        1 - F.size(F.array_distinct(words)) / count,
        F.least(chars / count, F.lit(40)) / 40,
        F.log1p(count.cast("double")) / 10,
    ]


@dataclass
class TextModel:
    """Logistic weights over squared and plain statistics; the last weight is the constant."""

    weights: list[float]

    def log_odds(self, text: Column) -> Column:
        shown = text_statistics(text)
        terms = [*shown, *(x * x for x in shown), F.lit(1.0)]
        total = F.lit(0.0)
        for w, x in zip(self.weights, terms, strict=True):
            total = total + F.lit(float(w)) * x
        return F.greatest(F.lit(-12.0), F.least(F.lit(12.0), total))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> list[float]:
    """Newton's method with a ridge penalty; with one kind of label, a constant."""
    x = np.concatenate([x, x**2, np.ones((len(x), 1))], axis=1)
    w = np.zeros(x.shape[1])
    if not len(y) or y.min() == y.max():
        w[-1] = 4.0 if not len(y) or y.min() else -4.0
        return w.tolist()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def fit_text_model(documents: DataFrame, labels: DataFrame) -> TextModel:
    """Fit on the documents of at most MAX_LABELS ``labels`` (doc_id, quality), chosen by a
    hash of the id."""
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(MAX_LABELS)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", *[
        x.cast("double").alias(f"x{i}") for i, x in enumerate(text_statistics(F.col("text")))]).toPandas().to_numpy(float)
    return TextModel(fit_logistic(rows[:, 1:], rows[:, 0]))


def _strength(shares: DataFrame, n: str, good: str, prior: Column | float) -> float:
    """How many documents the prior is worth, by the method of moments: the less shares vary
    beyond what chance explains, the more."""
    share = F.col(good) / F.col(n)
    got = shares.agg(
        F.count(F.lit(1)).alias("groups"), F.sum(n).alias("n"), F.sum(F.col(n) * F.col(n)).alias("squares"),
        F.sum(F.col(n) * (share - prior) ** 2).alias("spread"), F.sum(F.col(n) * prior * (1 - prior)).alias("chance")).first()
    if not got.n or got.groups < 2:
        return 100.0
    chance = got.chance / got.n  # mean variance of a single document
    between = (got.spread - got.groups * chance) / max(got.n - got.squares / got.n, 1e-9)
    return float(np.clip(chance / between - 1, 1.0, 1e6)) if between > 0 and chance > 0 else 1e6


def site_quality(evidence: DataFrame) -> DataFrame:
    """Posterior share of good documents per (host, path), from ``evidence`` (host, path, p), with the
    sums and weights that it follows from."""
    paths = evidence.groupBy("host", "path").agg(F.count("p").alias("n"), F.sum("p").alias("good")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = paths.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = float(total.good / total.n) if total.n else 0.5
    host_weight = _strength(hosts, "host_n", "host_good", F.lit(overall))
    sums = F.struct("n", "good", "host_n", "host_good", F.lit(overall).alias("overall"), F.lit(host_weight).alias("host_weight"))
    joined = paths.join(hosts.withColumnRenamed("host", "_host"), F.col("host").eqNullSafe(F.col("_host"))).select(
        "host", "path", "n", "good", sums.alias("sums")).withColumn("host_quality", _host_quality(F.col("sums"))).checkpoint()
    weight = F.lit(_strength(joined, "n", "good", F.col("host_quality")))
    return joined.select(
        "host", "path", F.col("n").alias("site_documents"), "host_quality",
        _path_quality(F.col("sums"), weight).alias("path_quality"), F.lit(overall).alias("overall_quality"),
        F.struct("sums", weight.alias("weight")).alias("figures"))


def _host_quality(sums: Column, own: Column | float = 0.0, counted: int = 0) -> Column:
    """Posterior of a host, without one document of quality ``own`` if it is ``counted``."""
    good, n = sums["host_good"] - own, sums["host_n"] - counted
    return (good + sums["host_weight"] * sums["overall"]) / (n + sums["host_weight"])


def _path_quality(sums: Column, weight: Column, own: Column | float = 0.0, counted: int = 0) -> Column:
    good, n = sums["good"] - own, sums["n"] - counted
    return (good + weight * _host_quality(sums, own, counted)) / (n + weight)


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def score(df: DataFrame, model: TextModel, host: str, path: str, text: str = "text") -> DataFrame:
    """Add text_quality, host_quality, path_quality and quality (all 0 to 1) to each row.

    A site's figures leave out the document itself, so that its text counts once.  NULL hosts or
    paths form a site of their own; NULL texts count as empty.  Columns of the same names are
    replaced, all others come back unchanged.  The text is read twice, once for the sites and once
    for the result, and only shuffled where there are more than BROADCAST_SITES sites.
    """
    own = 1 / (1 + F.exp(-model.log_odds(df[text])))
    sites = site_quality(df.select(df[host].alias("host"), df[path].alias("path"), own.alias("p"))).select("host", "path", "figures").checkpoint()
    if sites.count() <= BROADCAST_SITES:
        sites = F.broadcast(sites)
    rest = without(df, ["text_quality", "host_quality", "path_quality", "quality"])
    # The caller's columns travel in one, so that no name can clash with those used here.
    rows = df.select(F.struct(*[rest[f"`{c}`"] for c in rest.columns]).alias("row"), df[host].alias("own_host"), df[path].alias("own_path"), own.alias("p"))
    sums, weight = F.col("figures.sums"), F.col("figures.weight")
    found = rows.join(sites, F.col("own_host").eqNullSafe(F.col("host")) & F.col("own_path").eqNullSafe(F.col("path")), "left").select(
        "row", F.col("p").alias("text_quality"), _host_quality(sums, F.col("p"), 1).alias("host_quality"),
        _path_quality(sums, weight, F.col("p"), 1).alias("path_quality"), sums["overall"].alias("overall"))
    odds = _log_odds(F.col("text_quality")) + _log_odds(F.col("path_quality")) - _log_odds(F.col("overall"))
    return found.select("row.*", "text_quality", "host_quality", "path_quality", (1 / (1 + F.exp(-odds))).alias("quality"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; its source is the host, its language the section below."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_text_model(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return score(documents.select("doc_id", "source", "lang", "text"), model, "source", "lang").select(
        "doc_id", "source", "lang", "text_quality", "host_quality", "path_quality", "quality",
        (F.col("quality") >= KEPT_FROM).alias("kept"))
