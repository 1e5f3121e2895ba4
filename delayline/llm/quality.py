"""Text quality from a sparse ensemble of rules.

Shallow decision trees over simple text statistics propose conjunctions such as "few distinct words
and many symbols".  A lasso logistic regression keeps the few rules that matter and weighs them, and
the result is compiled into one Spark column expression, so scoring needs neither a model object
nor Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.llm.common import arrow_schema, documents, labelled_sample, text_of, written

SAMPLE_ROWS = 20_000
#: Shares of a text's bytes, by the bytes counted.
BYTE_SHARES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "blank": b" \t\r\n", "line_end": b"\n", "stop": b".,;:",
    "mark": b"!?", "symbol": b"#$%&*+=@^~", "bracket": b"|<>[]{}()\\/_", "accented": bytes(range(128, 256)),
}
WORD_STATISTICS = ("words_log", "word_length", "distinct_words", "repeated_words", "distinct_lines", "line_words")
STATISTICS = (*BYTE_SHARES, *WORD_STATISTICS)


def text_statistics(text: bytes) -> list[float]:
    """The values of ``STATISTICS`` for one whole text; an empty text has zeros."""
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [float(seen[list(group)].sum()) / max(1, len(text)) for group in BYTE_SHARES.values()]
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    return [*shares, float(np.log1p(len(words))), sum(map(len, words)) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
            len(set(lines)) / len(lines) if text else 0.0, float(np.log1p(len(words) / len(lines)))]


def with_statistics(rows: DataFrame, text_column: str = "text") -> DataFrame:
    """The table with its text replaced by one column per statistic."""
    others = [f for f in rows.schema if f.name != text_column]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), *(f"{s} double" for s in STATISTICS)])
    out, schema = arrow_schema(schema)

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([text_statistics(t) for t in batch[text_column].to_pylist()]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*(batch[f.name].cast(out.field(f.name).type) for f in others),
                                              *(pa.array(c) for c in table.T)], schema=out)

    return rows.withColumn(text_column, text_of(rows, text_column).cast("binary")).mapInArrow(measured, schema)


Rule = tuple[tuple[str, str, float], ...]  # (statistic, "<=" or ">", threshold), all of which must hold


class RuleModel(NamedTuple):
    """A logistic model over rules: the intercept and each rule's weight."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The probability of label 1 as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    """The rule as a condition on the statistics."""
    condition = F.lit(True)
    for name, sign, threshold in rule:
        condition = condition & (F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold)
    return condition


def tree_rules(description: str) -> set[Rule]:
    """Every path from a root to a node of the trees that Spark describes in ``description``."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            if line.lstrip().startswith("Tree"):
                path = []
            continue
        depth, feature, sign, threshold = len(found[1]), int(found[2]), found[3], float(found[4])
        path = [*(p for p in path if p[0] < depth), (depth, (STATISTICS[feature], sign, threshold))]
        rules.add(tuple(sorted({p for _, p in path})))
    return rules


def fit_rules(sample: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit a rule model to labelled statistics (``label`` 0 or 1 and ``STATISTICS``).

    With no rows the score is 0.5 throughout; with one label only, it is that label's smoothed share.
    """
    ones, n = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    prior = float(np.log((ones + 0.5) / (n - ones + 0.5)))
    if ones in (0, n):
        return RuleModel(prior, {})
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=5).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return RuleModel(prior, {})
    names = [f"r{i}" for i in range(len(rules))]
    marks = sample.select("label", *(holds(r).cast("double").alias(c) for r, c in zip(rules, names, strict=True)))
    marks = VectorAssembler(inputCols=names, outputCol="features").transform(marks).select("label", "features")
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=200,
                                tol=1e-4).fit(marks)
    return RuleModel(float(fitted.intercept), {r: float(w) for r, w in zip(rules, fitted.coefficients, strict=True) if w})


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.7 on).  NULL texts count as
    empty and have a score like any other; rows that repeat an id are scored one by one.
    """
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return score_quality(docs, labels, held_out)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality", threshold: float = 0.7,
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Fit on at most ``sample_rows`` labelled rows outside ``held_out`` (a condition on ``doc_id``), score all texts."""
    model = fit_rules(written(with_statistics(labelled_sample(docs, labels, label, ~held_out, sample_rows)), "labelled"))
    scored = with_statistics(docs.select("doc_id", "text")).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
