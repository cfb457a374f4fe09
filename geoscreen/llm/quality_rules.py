"""Quality rules learnt as a decision list.

Sequential covering on labelled documents: a rule grows by the threshold that
separates poor documents best, is pruned on documents it hasn't seen, and is
kept if it is precise there; what it covers is set aside and the next rule
starts.  The list becomes one ordered Spark conditional expression, which
anyone can read and which runs on all documents without Python.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.llm.common import cut, held_out, read_table
from geoscreen.llm.text_statistics import text_statistics

#: Bound of the labelled rows that rules are learnt from; only their counts leave the executors.
SAMPLE = 50_000
PRECISION = 0.95
MOST_RULES, MOST_CONDITIONS = 12, 4

#: What rules may test, as Spark expressions over the counts.
MEASURES = {
    "n_words": "double(n_words)",
    "mean_word": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
}

Rule = list[tuple[str, str, float]]


def _holds(rule: Rule, x: dict[str, np.ndarray]) -> np.ndarray:
    held = np.ones(len(next(iter(x.values()))), bool)
    for name, way, limit in rule:
        held &= x[name] >= limit if way == ">=" else x[name] <= limit
    return held


def _grow(x: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until only poor documents are left."""
    rule, inside = [], np.ones(len(poor), bool)
    while len(rule) < MOST_CONDITIONS and (~poor & inside).any() and (poor & inside).any():
        p, n = (poor & inside).sum(), (~poor & inside).sum()
        best = (0.0, None, None)
        for name, values in x.items():
            for limit in np.unique(np.quantile(values[poor & inside], np.linspace(0, 1, 33))):
                for way in (">=", "<="):
                    held = inside & (values >= limit if way == ">=" else values <= limit)
                    p1, n1 = (poor & held).sum(), (~poor & held).sum()
                    gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, (name, way, float(limit)), held)
        if best[1] is None:
            break
        rule.append(best[1])
        inside = best[2]
    return rule


def _precision(rule: Rule, x: dict[str, np.ndarray], poor: np.ndarray) -> tuple[float, int]:
    held = _holds(rule, x)
    return (poor & held).sum() / max(held.sum(), 1), int((poor & held).sum())


def learn_rules(x: dict[str, np.ndarray], poor: np.ndarray, precision: float = PRECISION) -> list[Rule]:
    """Rules that find poor documents, in order; none if nothing tells them apart.

    Two of three rows grow the rules, the third prunes and judges them.
    """
    judge = np.arange(len(poor)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < MOST_RULES and (poor & ~judge).any():
        grown = _grow({k: v[~judge] for k, v in x.items()}, poor[~judge])
        seen, labels = {k: v[judge] for k, v in x.items()}, poor[judge]
        shorter = [grown[:k] for k in range(1, len(grown) + 1)]
        rule = max(shorter, key=lambda r: (lambda q: (q[0] >= precision, q[1] if q[0] >= precision else q[0]))(_precision(r, seen, labels)), default=None)
        if rule is None or _precision(rule, seen, labels)[0] < precision or _precision(rule, seen, labels)[1] < 2:
            break
        # a later threshold in the same direction is tighter and makes an earlier one needless
        rules.append([c for i, c in enumerate(rule) if all(c[:2] != later[:2] for later in rule[i + 1:])])
        left = ~_holds(rule, x)
        x, poor, judge = {k: v[left] for k, v in x.items()}, poor[left], judge[left]
    return rules


def failed_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that a row of counts meets, from 1 on; null if none."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        held = F.lit(True)
        for name, way, limit in rule:
            value = F.expr(MEASURES[name])
            held = held & (value >= limit if way == ">=" else value <= limit)
        verdict = F.when(held, F.lit(number)).otherwise(verdict)
    return verdict


def labelled_sample(counts: DataFrame, labels: DataFrame, most: int = SAMPLE) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Measures and ``quality = 0`` of at most ``most`` labelled documents that aren't held out."""
    picked = (labels.filter("doc_id is not null and quality is not null").filter(~held_out())
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (counts.join(picked, "doc_id").select("doc_id", *[F.expr(e).alias(m) for m, e in MEASURES.items()], (F.col("quality") == 0).alias("poor"))
            .toPandas().sort_values("doc_id", kind="stable"))
    return {m: rows[m].to_numpy(float) for m in MEASURES}, rows["poor"].to_numpy(bool)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of every document with ``base_failed, failed_rule, kept``.

    Null and empty texts have no words and fail the base rule.  Without labels
    of both kinds there are no rules, and the base rule decides alone.
    """
    counts = cut(text_statistics(docs))
    rules = learn_rules(*labelled_sample(counts, labels))
    base = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (counts.withColumn("base_failed", base).withColumn("failed_rule", failed_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of ``folder``, with rules learnt from its ``labels``."""
    return judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
