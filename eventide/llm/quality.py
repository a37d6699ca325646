"""Document quality as a sparse ensemble of rules over text statistics.

Small boosted trees are grown on labelled documents. Every path from a root is a rule, a
conjunction of bounds on statistics; a lasso logistic regression keeps the few rules that matter.
The result is a Spark column expression, so scoring runs inside the scan with no Python workers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import spare

TRAINING_ROWS = 20_000
TREES = 60
DEPTH = 3
LASSO = 1e-3
ACCEPTED = 0.7


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all are 0 or 1 for an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.trim(text), r"[ \t-\r]+")
    size, count = F.greatest(F.length(text), F.lit(1)), F.size(words)
    share = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / size
    repeats = F.size(F.filter(F.zip_with(words, F.slice(words, 2, F.greatest(count, F.lit(1))), lambda a, b: a == b),
                              lambda same: same))
    return {
        "log_words": F.log10(count + 1),
        "word_length": F.length(text) / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "repeated_words": repeats / count,
        "capitals": share(r"\P{Lu}+"),
        "digits": share(r"[^0-9]+"),
        "marks": share(r"[\p{L}\p{N}\s.,]+"),
        "stops": share(r"[^.?!]+") * F.length(text) / count,
    }


@dataclass(frozen=True)
class Rule:
    """Holds where every (statistic, is above, bound) does."""

    bounds: tuple[tuple[str, bool, float], ...]

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([(rows[n] > b) == above for n, above, b in self.bounds])

    def column(self, values: dict[str, Column]) -> Column:
        out = F.lit(True)
        for name, above, bound in self.bounds:
            out = out & (values[name] > bound if above else values[name] <= bound)
        return out


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self, values: dict[str, Column]) -> Column:
        """Probability of label 1."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(rule.column(values), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _grow(rows, cuts, gradient, curvature, inside, bounds, found) -> np.ndarray:
    """Newton tree on the rows ``inside``; adds each node's rule to ``found`` and returns its values."""
    gain = lambda m: gradient[m].sum() ** 2 / (curvature[m].sum() + 1.0)
    if bounds:
        found[Rule(tuple(sorted(bounds)))] = None
    value = np.where(inside, gradient[inside].sum() / (curvature[inside].sum() + 1.0), 0.0)
    if len(bounds) == DEPTH or inside.sum() < 20:
        return value
    whole, best = gain(inside), (1e-3, None, None)
    for name, bins in cuts.items():
        for bound in bins:
            above = inside & (rows[name] > bound)
            if 10 <= above.sum() <= inside.sum() - 10:
                best = max(best, (gain(above) + gain(inside & ~above) - whole, name, float(bound)), key=lambda x: x[0])
    if best[1] is None:
        return value
    above = rows[best[1]] > best[2]
    return sum(_grow(rows, cuts, gradient, curvature, inside & (above == side), [*bounds, (best[1], side, best[2])], found)
               for side in (True, False))


UNTAUGHT = RuleEnsemble(0.0, {})  # what fitting no labels gives


def fit(rows: dict[str, np.ndarray], labels: np.ndarray) -> RuleEnsemble:
    """Grow trees, take their paths as rules, and weight these by lasso logistic regression.

    With one label only, or none, the score is the smoothed share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(base, {})
    cuts = {n: np.unique(np.quantile(v, np.linspace(0.02, 0.98, 24))) for n, v in rows.items()}
    found: dict[Rule, None] = {}
    margin = np.full(len(labels), base)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        step = _grow(rows, cuts, labels - p, p * (1 - p), np.ones(len(labels), bool), [], found)
        margin += 0.3 * step
        if np.abs(step).max() < 0.05:
            break
    rules = list(found)
    held = np.array([r.holds(rows) for r in rules], float).T
    weights, ahead, intercept, momentum = np.zeros(len(rules)), np.zeros(len(rules)), base, 1.0
    rate = 4 / (np.linalg.norm(held, 2) ** 2 / len(labels) + 1)
    for _ in range(1500):  # accelerated proximal gradient
        error = labels - 1 / (1 + np.exp(-(intercept + held @ ahead)))
        new = ahead + rate * (held.T @ error) / len(labels)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * LASSO, 0)
        intercept += rate * error.mean()
        after = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / after * (new - weights), new, after
    return RuleEnsemble(float(intercept), {r: float(w) for r, w in zip(rules, weights) if w})


def held_out(key: Column) -> Column:
    """A quarter of the keys, whose labels are never learnt from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their key."""
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(rows))
    values = statistics(F.col("text"))
    found = (docs.select("doc_id", "text").join(F.broadcast(known.dropDuplicates(["doc_id"])), "doc_id")
             .select("label", *[v.cast("double").alias(n) for n, v in values.items()]).limit(2 * rows).toPandas())
    return fit({n: found[n].to_numpy() for n in values}, found["label"].to_numpy(float))


def with_score(docs: DataFrame, model: RuleEnsemble, out: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in ``out``; null texts count as empty."""
    values = statistics(F.col("text"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != out]
    name = spare(docs, "_statistics")
    stats = docs.select(*kept, F.struct(*[v.cast("double").alias(n) for n, v in values.items()]).alias(name))
    return stats.select(*kept, model.score({n: F.col(f"{name}.{n}") for n in values}).alias(out))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ACCEPTED; all of them if no label of theirs can be learnt from.

    Null texts are judged as empty ones, and repeated rows all stay or all go.
    """
    model, score = train(docs, labels), spare(docs, "_quality")
    if model == UNTAUGHT:
        return docs
    return with_score(docs, model, score).where(F.col(score) >= ACCEPTED).select([f"`{c}`" for c in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                          (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
