"""Quality scores that combine a document's own evidence with its site's record.

A classifier over counts of the text gives each document a probability.  Summed
by site and by section of a site, these give posteriors in a hierarchy: a
section is drawn toward its site and a site toward all documents, the more so
the fewer documents it has.  How strongly is estimated from how much sites
differ (empirical Bayes).  A document doesn't count in its own section.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.llm.common import cut, read_table
from geoscreen.llm.quality_rules import MEASURES, labelled_sample
from geoscreen.llm.text_statistics import text_statistics

THRESHOLD = 0.5
STEPS = 60


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the first column of ``x`` is 1."""
    w = np.zeros(x.shape[1])
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


#: Each measure enters as it is, as a square root, which spreads small shares, and as a logarithm.
SHAPES = (("{}", lambda v: v), ("sqrt({})", np.sqrt), ("ln(1 + {})", np.log1p))


def document_evidence(sample: tuple[dict[str, np.ndarray], np.ndarray]) -> Column:
    """Probability of good quality as an expression over the counts."""
    measures, poor = sample
    good = float((1 - poor).mean()) if len(poor) else 0.5
    if not len(poor) or poor.all() or not poor.any():
        return F.lit(min(max(good, 0.01), 0.99))
    columns, terms = [np.ones(len(poor))], []
    for name, values in measures.items():
        for text, shape in SHAPES:
            v = shape(values)
            middle, spread = float(v.mean()), float(v.std()) or 1.0
            columns.append((v - middle) / spread)
            terms.append((text.format(f"({MEASURES[name]})"), middle, spread))
    w = fit_logistic(np.stack(columns, 1), 1.0 - poor)
    total = F.lit(float(w[0]))
    for (text, middle, spread), weight in zip(terms, w[1:], strict=True):
        total = total + (F.expr(text) - middle) / spread * float(weight)
    return 1 / (1 + F.exp(-F.greatest(F.least(total, F.lit(30.0)), F.lit(-30.0))))


def _strength(groups: DataFrame, prior: str) -> float:
    """Documents that a group's prior weighs as much as, from the spread of group means around it."""
    spread = groups.filter("n > 1").agg(
        F.sum(F.expr(f"n * pow(good / n - {prior}, 2)")), F.sum(F.expr(f"{prior} * (1 - {prior})")),
        F.sum("n"), F.sum(F.expr(f"n * {prior} * (1 - {prior})"))).first()
    if not spread[2]:
        return 10.0
    between = max(spread[0] - spread[1], 0.0)
    return min(max(spread[3] / between - 1, 1.0), 1e4) if between else 1e4


def site_scores(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, site, section, evidence, site_rate, section_rate, score, kept`` for every document.

    Null sites and sections are sites and sections of their own.  Null and empty
    texts are judged by their counts, which are 0.  Without labels of both kinds
    every document has the same evidence.
    """
    placed = docs.select("doc_id", "text", F.col(site).alias("site"), F.col(section).alias("section"))
    counts = cut(text_statistics(placed, ("doc_id", "site", "section")))
    evidence = document_evidence(labelled_sample(counts, labels))
    judged = cut(counts.select("doc_id", "site", "section", evidence.alias("evidence")))
    sections = cut(judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    everything = sites.agg(F.sum("n"), F.sum("good")).first()
    overall = min(max((everything[1] or 0.0) / (everything[0] or 1), 1e-3), 1 - 1e-3)
    sites = sites.withColumn("prior", F.lit(overall))
    pull = _strength(sites, "prior")
    rates = sites.select(F.col("site").alias("of"), ((F.col("good") + pull * overall) / (F.col("n") + pull)).alias("site_rate"))
    sections = sections.join(rates, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    pull = _strength(sections, "site_rate")
    sections = sections.select(F.col("site").alias("of"), F.col("section").alias("part"), "n", "good", "site_rate")
    both = judged.join(sections, F.col("site").eqNullSafe(F.col("of")) & F.col("section").eqNullSafe(F.col("part")))
    rate = (F.col("good") - F.col("evidence") + pull * F.col("site_rate")) / (F.col("n") - 1 + pull)

    def logit(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
        return F.log(p / (1 - p))

    total = logit(F.col("evidence")) + logit(F.col("section_rate")) - logit(F.lit(overall))
    return (both.withColumn("section_rate", rate).withColumn("score", 1 / (1 + F.exp(-total)))
            .select("doc_id", "site", "section", "evidence", "site_rate", "section_rate", "score", (F.col("score") >= threshold).alias("kept")))


def document_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document of ``folder``: its source is the site, each language a section of it."""
    return site_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
