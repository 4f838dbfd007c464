"""Filter URLs using rules and logistic regression on hashed n-grams of the host and path.

Classification uses only Spark SQL functions and runs in a single pass without a shuffle.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import checkpoint_phase

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/de/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per n-gram hash bucket, regardless of data volume."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Predict the probability that a URL should be blocked."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        # For longs, F.hash matches the hash that HashingTF used to assign buckets in training.
        margin = F.aggregate(
            ngram_hashes(host, path),
            F.lit(self.intercept),
            lambda acc, ngram: acc
            + weights[F.pmod(F.hash(ngram), F.lit(len(self.weights)))],
        )
        return 1 / (1 + F.exp(-margin))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path`` columns parsed from ``url``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    return pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def ngram_hashes(host: Column, path: Column) -> Column:
    """Hash the distinct character n-grams of the host and path, including boundary markers."""

    def hash_ngrams(part_name: str, text: Column, length: int) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"))
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(part_name), ngram))

    parts = {"host": host, "path": path}
    return F.array_distinct(
        F.concat(
            *(
                hash_ngrams(*part, length)
                for part in parts.items()
                for length in GRAM_LENGTHS
            )
        )
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (or nulls)."""
    rule_name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), rule.verdict == BLOCK)):
        is_match = rule.fits(F.col("host"), F.col("path"))
        rule_name = F.when(is_match, rule.name).otherwise(rule_name)
        verdict = F.when(is_match, rule.verdict).otherwise(verdict)
    return with_host_and_path(pages).withColumns(
        {"rule": rule_name, "verdict": verdict}
    )


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 5000,
    num_buckets: int = 1 << 14,
    reg_param: float = 0.01,
) -> UrlModel:
    """Fit the model on at most ``max_examples`` rows of ``url`` and ``verdict``, sampled by hash.

    Rows are deduplicated, and those with a null or a verdict other than allow or block are dropped.
    If either class is missing, the model predicts the smoothed block rate for every URL.
    """
    sample = (
        labelled.select("url", "verdict")
        .filter(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
        .orderBy(F.xxhash64("url"), "url", "verdict")
        .limit(max_examples)
    )
    examples = checkpoint_phase(
        with_host_and_path(sample).select(
            ngram_hashes(F.col("host"), F.col("path")).alias("grams"),
            (F.col("verdict") == BLOCK).cast("double").alias("label"),
        )
    )
    num_allowed, num_blocked = examples.agg(
        *(F.count_if(F.col("label") == y) for y in (0, 1))
    ).first()
    if not num_allowed or not num_blocked:
        return UrlModel([0.0], log((num_blocked + 1) / (num_allowed + 1)))
    hashing_tf = HashingTF(
        numFeatures=num_buckets, inputCol="grams", outputCol="features"
    )
    estimator = LogisticRegression(
        maxIter=30, tol=1e-4, regParam=reg_param, standardization=False
    )
    model = estimator.fit(hashing_tf.transform(examples))
    return UrlModel(model.coefficients.toArray().round(6).tolist(), model.intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence, with ties going to the block rule. If no rule
    matches, a URL is blocked when its probability exceeds ``threshold``. A URL that is null or has
    no ``://`` gets an empty host and path. Long URLs are not truncated.

    Rows are classified independently, so duplicates are kept and an empty input returns no rows.
    Other columns pass through unchanged, nulls included, unless an output column overwrites them.
    """
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        apply_rules(pages, rules)
        .withColumn(
            "block_probability", model.block_probability(F.col("host"), F.col("path"))
        )
        .withColumn("verdict", F.coalesce("verdict", prediction))
    )
