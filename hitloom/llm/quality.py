"""An interpretable quality classifier based on RuleFit (Friedman and Popescu, "Rule Ensembles", 2008).

Candidate rules are extracted from boosted trees trained on text statistics. A lasso logistic regression selects and
weights a sparse subset, which is compiled into a single Spark expression.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, exp, expr, lit, when

from hitloom.llm.boosting import BoostedTrees, Condition
from hitloom.llm.lasso import lasso_logistic
from hitloom.llm.sampling import bounded_sample
from hitloom.llm.text_statistics import STATISTICS, with_statistics

TREES, DEPTH = 40, 3

Rule = tuple[Condition, ...]


def _sql(rule: Rule) -> str:
    return " AND ".join(
        f"statistics.{STATISTICS[feature]} {'>' if above else '<='} {threshold!r}D"
        for feature, threshold, above in rule
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Model the log-odds of good quality as ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def describe(self) -> list[tuple[str, float]]:
        """Return a (SQL condition, weight) pair for each rule, sorted by descending absolute weight."""
        return sorted(
            ((_sql(rule), weight) for rule, weight in self.weights.items()),
            key=lambda rule: -abs(rule[1]),
        )

    def compile(self) -> Column:
        """Build the score expression over the ``statistics`` column using only built-in Spark functions."""
        terms = (
            when(expr(condition), weight).otherwise(0.0)
            for condition, weight in self.describe()
        )
        return 1 / (1 + exp(-reduce(operator.add, terms, lit(self.intercept))))


def _extract_distinct_rules(
    features: np.ndarray, labels: np.ndarray, seed: int
) -> dict[Rule, np.ndarray]:
    """Map tree paths to row masks, keeping only the shortest of any paths that split the rows identically."""
    model = BoostedTrees.fit(
        features,
        labels,
        TREES,
        DEPTH,
        min_leaf_rows=max(2, len(labels) // 500),
        seed=seed,
    )
    rules_by_split = {}
    for rule in sorted(
        (path for tree in model.trees for path in tree.paths()), key=len
    ):
        mask = np.logical_and.reduce([condition.holds(features) for condition in rule])
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (rule, mask))
    return dict(rules_by_split.values())


def fit_rules(
    features: np.ndarray, labels: np.ndarray, sparsity: float = 0.03, seed: int = 0
) -> RuleEnsemble:
    """Fit rules on ``STATISTICS`` features. The L1 penalty grows with rule length and, like noise, with sqrt(rows)."""
    if not len(labels):
        return RuleEnsemble(0.0, {})
    rules = _extract_distinct_rules(features, labels, seed)
    design_matrix = np.column_stack([np.ones(len(labels)), *rules.values()])
    penalties = sparsity * np.sqrt(len(labels)) * np.sqrt([0, *map(len, rules)])
    # Label smoothing keeps the intercept finite when only one class is present.
    smoothing = 0.1 / len(labels)
    intercept, *weights = lasso_logistic(
        design_matrix, labels * (1 - 2 * smoothing) + smoothing, penalties
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_train_rows: int = 20_000,
    id_column: str = "doc_id",
    label_column: str = "quality",
    text_column: str = "text",
) -> RuleEnsemble:
    """Train a rule ensemble on at most ``max_train_rows`` documents labelled 0 or 1 in ``labels``.

    Null ids and other label values are ignored, duplicate rows count once, and a document with both labels counts
    towards both classes. If there are no labelled documents, every score is 0.5.
    """
    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    labels_df = labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
    labels_df = bounded_sample(
        labels_df, col("id"), max_train_rows / max(labels_df.count(), 1), max_train_rows
    )
    labelled_docs = (
        docs.select(id_column, text_column)
        .toDF("id", "text")
        .join(broadcast(labels_df), "id")
    )
    sample = bounded_sample(
        labelled_docs,
        col("id"),
        1.0,
        max_train_rows,
        lambda df: with_statistics(df).drop("text"),
    ).toArrow()
    features = np.column_stack(
        [column.to_numpy() for column in sample["statistics"].flatten()]
    )
    return fit_rules(features, sample["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    rules: RuleEnsemble,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``statistics``, ``score`` (probability of label 1) and ``predicted`` (1 if score >= ``threshold``, else 0).

    Existing columns of those names are overwritten. Results depend only on each row's full text, so duplicate rows
    score the same and nulls elsewhere have no effect. Null text is scored as empty. Empty input produces empty output.
    """
    scored = with_statistics(docs, text_column).withColumn("score", rules.compile())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
