"""Quality classifier: conjunctive rules from trees, weighted by a lasso logistic regression.

The fitted model is a Spark column expression over statistics of the text, so scoring a
corpus is one scan without a join or Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.llm.corpus import bound, saved, words_of

Rule = tuple[tuple[int, bool, float], ...]
"""Conditions on statistics: index, whether the value must lie above the bound, the bound."""

STATISTICS = ("words", "word_chars", "distinct_share", "repeat_share", "symbol_share", "mark_share", "upper_share", "digit_share")


def statistics(text: Column) -> Column:
    """Struct of :data:`STATISTICS` of a text; null counts as empty, shares of an empty text are 0.

    ``distinct_share`` and ``repeat_share`` (equal to the word before) are per word,
    the others per character.
    """
    return bound(F.coalesce(text, F.lit("")), lambda t: bound(words_of(t), lambda words: _statistics(t, words)))


def _statistics(text: Column, words: Column) -> Column:
    n, chars = F.size(words), F.length(text)
    per_word = lambda x: F.when(n > 0, x / n).otherwise(0.0)
    share = lambda pattern: F.when(chars > 0, (chars - F.length(F.regexp_replace(text, pattern, ""))) / chars).otherwise(0.0)
    values = (
        n.cast("double"),
        per_word(F.length(F.array_join(words, ""))),
        per_word(F.size(F.array_distinct(words))),
        per_word(F.size(F.filter(F.zip_with(words, F.slice(words, 2, n), lambda a, b: a == b), lambda equal: equal))),
        share("[#*$%&|<>]+"),
        share("[!?]+"),
        share("\\p{Lu}+"),
        share("[0-9]+"),
    )
    return F.struct(*[v.alias(name) for name, v in zip(STATISTICS, values)])


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; :meth:`score` compiles them into a column."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self, stats: Column) -> Column:
        """Probability of label 1 for a struct of :func:`statistics`."""
        return bound(stats, lambda s: 1 / (1 + F.exp(-sum(
            (F.when(holds(rule, s), weight).otherwise(0.0) for weight, rule in self.rules), F.lit(self.intercept)))))


def holds(rule: Rule, stats: Column) -> Column:
    """True where every condition of ``rule`` is met."""
    return reduce(lambda a, b: a & b, [
        (stats[STATISTICS[k]] > bound) if above else (stats[STATISTICS[k]] <= bound) for k, above, bound in rule])


def _tree_rules(node, path: dict[tuple[int, bool], float]) -> list[Rule]:
    """The path to every node below ``node``, each as its tightest conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return []
    found, index, bound = [], node.split().featureIndex(), node.split().threshold()
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        old = path.get((index, above), bound)
        longer = path | {(index, above): max(old, bound) if above else min(old, bound)}
        found += [tuple((k, up, b) for (k, up), b in sorted(longer.items())), *_tree_rules(child, longer)]
    return found


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, lasso: float = 0.003, seed: int = 7) -> RuleModel:
    """Fit a model to ``labelled(stats, label)``, labels 0 and 1.

    With one class or no rows, the model is the smoothed share of label 1.
    """
    n, ones = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < ones < n:
        share = (ones + 1) / (n + 2)
        return RuleModel(float(_log_odds(share)), ())
    data = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(
        labelled.select(F.col("label").cast("double").alias("label"), "stats.*"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed).fit(data)
    rules = sorted({rule for tree in forest.trees for rule in _tree_rules(tree._call_java("rootNode"), {})})
    if not rules:
        return RuleModel(float(_log_odds(ones / n)), ())
    # the regression needs each pattern of fired rules once, with its number of rows
    fired = labelled.select(F.col("label").cast("double").alias("label"),
                            F.array(*[holds(rule, F.col("stats")).cast("double") for rule in rules]).alias("fired"))
    patterns = fired.groupBy("label", "fired").agg(F.count("*").cast("double").alias("rows")).coalesce(1)
    fit = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=30, weightCol="rows").fit(
        patterns.select("label", "rows", array_to_vector("fired").alias("features")))
    kept = tuple((float(w), rule) for w, rule in zip(fit.coefficients.toArray(), rules) if w)
    return RuleModel(float(fit.intercept), kept)


def _log_odds(share: float) -> float:
    return log(share / (1 - share))


def quality_model(docs: DataFrame, labels: DataFrame, learn: Column, most: int = 20_000) -> RuleModel:
    """Learn ``labels(doc_id, label)`` of those rows for which ``learn`` (over ``doc_id``) holds.

    ``most`` bounds the labelled rows, chosen by the hash of their id; null labels are left out.
    """
    chosen = saved(labels.where(learn & F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "chosen_labels")
    # at most ``most`` labels go to every task, and statistics are computed for their documents only
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    return fit_rules(saved(rows.select(statistics(F.col("text")).alias("stats"), "label").coalesce(8), "labelled_statistics"))
