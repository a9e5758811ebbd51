"""A sparse rule ensemble that scores text quality from statistics.

Shallow trees are grown on labelled documents; every path from a root to one
of its nodes is a rule, a conjunction of bounds on statistics. A logistic
regression with a lasso penalty keeps the few rules that matter, and these are
compiled into one Spark column expression, so scoring is plain arithmetic
inside the query.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.language_id import held_out
from millrace.sources.staging import stored

CONDITION = re.compile(r"^(\s*)(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")
SEED = 7


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda x: x != "")
    lines = F.split(text, "\n")
    n_words = F.greatest(F.size(words), F.lit(1))
    return {
        "log_chars": F.log1p(F.length(text)),
        "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "upper_share": F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
        "symbol_share": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")) / chars,
        "digit_share": F.regexp_count(text, F.lit(r"\p{N}")) / chars,
        "stop_share": F.regexp_count(text, F.lit(r"[.,]")) / n_words,
        "line_words": n_words / F.size(lines),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds: (statistic, '<=' or '>', value)."""

    bounds: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        holds = F.lit(True)
        for name, sign, value in self.bounds:
            holds = holds & (F.col(name) <= value if sign == "<=" else F.col(name) > value)
        return holds.cast("double")


@dataclass
class RuleEnsemble:
    """Weighted rules; the score is the logistic of their sum."""

    weights: dict[Rule, float]
    intercept: float

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + weight * rule.column()
        return 1 / (1 + F.exp(-total))


def tree_rules(tree_text: str, names: list[str]) -> list[Rule]:
    """The rules of all paths in a tree's printed form."""
    rules, path = [], []
    for line in tree_text.splitlines():
        if found := CONDITION.match(line):
            depth = len(found[1])
            path = [x for x in path if x[0] < depth] + [(depth, (names[int(found[3])], found[4], float(found[5])))]
            rules.append(Rule(tuple(sorted(x[1] for x in path))))
    return rules


def fit_rules(rows: DataFrame, names: list[str], trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learn from ``rows``: a column for each of ``names`` and ``label`` (0 or 1).

    With no rows the score is 0.5 for every text, with labels of one kind it is
    their smoothed share.
    """
    counts = rows.groupBy("label").count().collect()
    good, total = sum(x["count"] for x in counts if x.label == 1), sum(x["count"] for x in counts)
    if len(counts) < 2:
        return RuleEnsemble({}, math.log((good + 0.5) / (total - good + 0.5)))
    labels = F.col("label").cast("double").alias("label")
    examples = rows.select(labels, array_to_vector(F.array(*(F.col(x).cast("double") for x in names))).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=SEED, subsamplingRate=0.7, featureSubsetStrategy="onethird").fit(examples)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree.toDebugString, names)))
    if not rules:
        return RuleEnsemble({}, math.log((good + 0.5) / (total - good + 0.5)))
    examples = rows.select(labels, array_to_vector(F.array(*(x.column() for x in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(examples)
    weights = dict(zip(rules, lasso.coefficients.toArray().tolist(), strict=True))
    return RuleEnsemble({rule: weight for rule, weight in weights.items() if weight}, lasso.intercept)


def quality_scores(docs: DataFrame, labels: DataFrame, max_examples: int = 50_000) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) for quality as ``labels`` (doc_id, quality) marks it.

    Returns doc_id, held_out, score and predicted. Held-out documents teach
    nothing; of more than ``max_examples`` other labelled rows, about that many
    are used, chosen by the hash of their doc_id. Null and empty texts are
    scored by their statistics like any other; labels without an id or a
    quality are ignored.
    """
    names = list(columns := statistics(F.col("text")))
    scored = stored(docs.select("doc_id", held_out().alias("held_out"), *(x.cast("double").alias(name) for name, x in columns.items())), "text-statistics")
    marked = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    share = max_examples / max(marked.count(), 1)
    if share < 1:
        marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # Bounded by max_examples, and read again in every step of the fit.
    examples = stored(scored.join(marked, "doc_id").select("label", *names).coalesce(8), "quality-examples")
    score = fit_rules(examples, names).score()
    return scored.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
