"""Quality classifier: a sparse ensemble of rules, scored as one Spark column expression.

Trees fitted to a bounded sample of labelled documents suggest rules: each path from a root
is a conjunction of limits on statistics. A lasso-penalised logistic regression keeps few of
them, and those become a weighted sum that Spark evaluates for every document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.quality_rules import labelled_sample
from sluice.llm.statistics import SHARES, document_statistics
from sluice.llm.trees import Trees, fit_trees, sigmoid
from sluice.session import settled

MAX_LABELLED = 20_000
TREES = 20
PENALTY = 0.002

Rule = tuple[tuple[str, bool, float], ...]  # (statistic, whether it is at most the limit, limit)


class RuleEnsemble(NamedTuple):
    """Log-odds of label 1: ``base`` plus the weights of all rules that hold."""

    base: float
    rules: tuple[tuple[float, Rule], ...]

    def column(self) -> Column:
        """The score between 0 and 1 as an expression over the columns of ``document_statistics``."""
        total = F.lit(self.base)
        for weight, rule in self.rules:
            holds = F.lit(True)
            for name, at_most, limit in rule:
                holds = holds & ((F.col(name) <= limit) if at_most else (F.col(name) > limit))
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(trees: Trees, names: list[str]) -> list[Rule]:
    """Every distinct path that starts at a root, to inner nodes and leaves alike."""
    found: dict[Rule, None] = {}

    def walk(node: int, path: Rule) -> None:
        if path:
            found[path] = None
        if trees.left[node] != node:
            limit = (names[trees.feature[node]], float(trees.threshold[node]))
            walk(trees.left[node], (*path, (limit[0], True, limit[1])))
            walk(trees.right[node], (*path, (limit[0], False, limit[1])))

    for root in trees.roots:
        walk(root, ())
    return list(found)


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 500) -> tuple[float, np.ndarray]:
    """Intercept and weights that minimise mean log loss plus ``penalty`` times their absolute sum.

    Accelerated proximal gradient steps; the intercept is not penalised.
    """
    x = np.column_stack([np.ones(len(x)), x])
    size = 4 * len(x) / max(np.linalg.norm(x, 2) ** 2, 1e-12)
    w = ahead = np.zeros(x.shape[1])
    t = 1.0
    for _ in range(steps):
        moved = ahead - size * (x.T @ (sigmoid(x @ ahead) - y)) / len(x)
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - size * penalty, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        w, ahead = moved, moved + (before - 1) / t * (moved - w)
    return float(w[0]), w[1:]


def fit_rule_ensemble(statistics: DataFrame, labels: DataFrame, label: str = "quality",
                      limit: int = MAX_LABELLED) -> RuleEnsemble:
    """Fit rules to at most ``limit`` labelled documents.

    Labels of one class only give no rules and a constant score; no labels at all give 0.5.
    """
    rows = labelled_sample(statistics, labels, label, limit).select("label", *SHARES).toPandas()
    y = rows["label"].to_numpy()
    if len(set(y)) < 2:
        return RuleEnsemble(0.0 if not len(y) else 5.0 * (2 * y[0] - 1), ())
    names = list(SHARES)
    rules = tree_rules(fit_trees(rows[names].to_numpy(), y, count=TREES), names)
    holds = np.ones((len(y), len(rules)))
    for k, rule in enumerate(rules):
        for name, at_most, value in rule:
            holds[:, k] *= (rows[name] <= value) == at_most
    base, weights = lasso_logistic(holds, y, PENALTY)
    return RuleEnsemble(base, tuple((float(w), r) for w, r in zip(weights, rules) if w))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` for every document, null and empty texts included. Texts are read once."""
    statistics = settled(document_statistics(docs))
    return statistics.select("doc_id", fit_rule_ensemble(statistics, labels).column().alias("score"))
