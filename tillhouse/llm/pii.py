"""Detect and redact PII by generating candidate spans and scoring them with gradient-boosted trees.

Only candidate generation runs in Python. The model is trained with MLlib and converted to a SQL
expression, so candidates are scored within their document's row and redaction needs no shuffle.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    checkpoint_phase,
    repartition_small_input,
    text_or_empty,
)
from tillhouse.llm.pii_candidates import KINDS, candidate_parts, features

SPANS = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"


@dataclass(frozen=True)
class Detector:
    """A SQL expression for a ``candidate``'s calibrated ``probability``, and per-kind thresholds."""

    probability: str
    thresholds: Mapping[str, float]

    def accepts(self, span: Column) -> Column:
        """Return whether a scored span is a strict match (``certain``) or meets its kind's threshold."""
        is_accepted = span["certain"]
        for kind, threshold in self.thresholds.items():
            is_accepted |= (span["kind"] == kind) & (span["probability"] >= threshold)
        return is_accepted


def train_detector(
    labelled: DataFrame,
    max_examples: int = 4000,
    min_precision: float = 0.97,
    n_trees: int = 12,
) -> Detector:
    """Train a detector on up to ``max_examples`` rows of ``text`` and ground-truth ``spans``.

    The trees are fitted on 75% of the rows. The holdout set calibrates the probabilities (Platt
    scaling) and selects each kind's threshold: the lowest value from 0.5 up that achieves
    ``min_precision``. If no threshold does, only strict matches of that kind are redacted.
    """
    examples = _labelled_candidates(labelled, max_examples)
    if examples.select("held_out", "label").distinct().count() < 4:
        raise ValueError(
            "the examples have too few true or false candidates to learn from"
        )
    gbt = GBTClassifier(
        maxIter=n_trees, maxDepth=6, stepSize=0.5, checkpointInterval=-1, seed=0
    )
    vectorized = examples.withColumn(
        "features", array_to_vector(F.col("candidate.features"))
    )
    margin_sql = _model_to_sql(gbt.fit(vectorized.filter("NOT held_out")))
    # Wrap the trees in a lambda to bypass codegen, which would exceed the JVM method size limit.
    interpreted_sql = f"transform(array(candidate), candidate -> {margin_sql})[0]"
    held_out = checkpoint_phase(
        examples.filter("held_out").selectExpr(
            "candidate.kind", "label", f"{interpreted_sql} AS margin"
        )
    )
    platt_model = LogisticRegression(maxIter=10, regParam=1e-3).fit(
        held_out.withColumn("features", array_to_vector(F.array("margin")))
    )
    calibrate = f"1 / (1 + exp(-({platt_model.coefficients[0]}D * ({{}}) + {platt_model.intercept}D)))".format
    scored = held_out.withColumn("probability", F.expr(calibrate("margin")))
    return Detector(calibrate(margin_sql), _select_thresholds(scored, min_precision))


def redact(
    docs: DataFrame, detector: Detector, spans: str | None = "spans"
) -> DataFrame:
    """Replace PII throughout ``text`` with tags such as ``<EMAIL>`` and add a ``spans`` column.

    Each span has a ``kind``, ``start`` and ``end`` (code point offsets in the original text), a
    ``certain`` flag and a ``probability``. Spans are sorted by kind in ``KINDS`` order, then start.
    Strict matches (``certain``) are always kept. The rest are selected greedily by probability,
    then length, then position, skipping any that overlap an already selected span.

    Null or empty text is unchanged and has no spans. Rows are processed independently, so
    duplicates are preserved and empty input returns no rows. Other columns pass through, nulls
    included, but an existing column named by ``spans`` is replaced. If ``spans`` is None, no column
    is added.
    """
    col_name = spans or f"spans_{uuid4().hex}"
    parts = F.col(col_name)
    scoring_sql = f"""
        transform(`{col_name}`, part -> struct(part.start, part.text, transform(
            part.spans,
            candidate -> struct(
                candidate.kind, candidate.start, candidate.end, candidate.certain,
                if(candidate.certain, 1D, {detector.probability}) AS probability
            )
        ) AS spans))
    """

    def select_spans(candidates: Column) -> Column:
        return _resolve_overlaps(
            F.filter(candidates, lambda span: detector.accepts(span))
        )

    def output_sort_key(span: Column) -> list[Column]:
        return [F.array_position(F.lit(list(KINDS)), span["kind"]), span["start"]]

    redacted_text = F.when(
        F.size(parts) > 0, F.array_join(F.transform(parts, _redact_part), "")
    )
    output_spans = _sort_spans(F.flatten(parts["spans"]), output_sort_key)
    redacted = (
        repartition_small_input(docs, "text")
        .drop(col_name)
        .withColumn(col_name, _featurize_candidate_parts())
        .withColumn(col_name, _with_spans(F.expr(scoring_sql), select_spans))
        .withColumns(
            {
                "text": F.coalesce(redacted_text, F.col("text").cast("string")),
                col_name: output_spans,
            }
        )
    )
    return redacted if spans else redacted.drop(col_name)


def _with_spans(parts: Column, transform_fn: Callable[[Column], Column]) -> Column:
    return F.transform(
        parts, lambda part: part.withField("spans", transform_fn(part["spans"]))
    )


def _featurize_candidate_parts() -> Column:
    def add_features(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: span.withField("features", features(span))
        )

    return _with_spans(candidate_parts(text_or_empty()), add_features)


def _labelled_candidates(labelled: DataFrame, max_examples: int) -> DataFrame:
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span["start"] == candidate["start"]) & (
            span["end"] == candidate["end"]
        )
        return same_offsets & (span["kind"] == candidate["kind"])

    def drop_strict_overlaps(spans: Column) -> Column:
        # Candidates that overlap a strict match are never selected, and training on them would
        # teach the model that their format is not PII.
        return F.filter(
            spans,
            lambda span: ~F.exists(
                spans, lambda s: s.certain & _spans_overlap(s, span)
            ),
        )

    parts = _with_spans(_featurize_candidate_parts(), drop_strict_overlaps)
    return checkpoint_phase(
        labelled.select(text_or_empty().alias("text"), "spans")
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
        .withColumn("candidate", F.explode(F.flatten(parts["spans"])))
        .select(
            "candidate",
            F.coalesce(
                F.exists("spans", matches_candidate).cast("double"), F.lit(0.0)
            ).alias("label"),
            (F.pmod(F.hash("text"), F.lit(4)) == 0).alias("held_out"),
        )
    )


def _model_to_sql(model: GBTClassificationModel) -> str:
    """Build SQL for the weighted sum of the trees, which PySpark exposes only via ``toDebugString``."""
    nodes = re.finditer(
        r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", model.toDebugString
    )

    def parse_tree() -> str:
        feature, threshold, prediction = next(nodes).groups()
        if prediction is not None:
            return f"{prediction}D"
        return f"if(candidate.features[{feature}] <= {threshold}D, {parse_tree()}, {parse_tree()})"

    return " + ".join(f"{weight}D * {parse_tree()}" for weight in model.treeWeights)


def _select_thresholds(scored: DataFrame, min_precision: float) -> dict[str, float]:
    """Return each kind's lowest threshold in 0.5, 0.55, ... 0.95 that achieves ``min_precision``."""
    return dict(
        scored.withColumn(
            "threshold", F.explode(F.lit([step / 20 for step in range(10, 20)]))
        )
        .filter("probability >= threshold")
        .groupBy("kind", "threshold")
        .agg(F.avg("label").alias("precision"))
        .filter(F.col("precision") >= min_precision)
        .groupBy("kind")
        .agg(F.min("threshold"))
        .collect()
    )


def _sort_spans(spans: Column, sort_key: Callable[[Column], list[Column]]) -> Column:
    keyed = F.transform(
        spans, lambda span: F.struct(*sort_key(span), span.alias("span"))
    )
    return F.sort_array(keyed)["span"]


def _spans_overlap(left: Column, right: Column) -> Column:
    return (left["start"] < right["end"]) & (right["start"] < left["end"])


def _resolve_overlaps(spans: Column) -> Column:
    def priority_key(span: Column) -> list[Column]:
        return [
            ~span["certain"],
            -span["probability"],
            span["start"] - span["end"],
            span["start"],
        ]

    def select_span(acc: Column, span: Column) -> Column:
        has_overlap = F.exists(acc, lambda other: _spans_overlap(other, span))
        return F.when(
            span["certain"] | ~has_overlap, F.array_append(acc, span)
        ).otherwise(acc)

    return F.aggregate(
        _sort_spans(spans, priority_key), F.array().cast(SPANS), select_span
    )


def _redact_part(part: Column) -> Column:
    """Replace the spans in a part's text with tags. Overlapping spans share the first span's tag."""

    def slice_text(start: Column, length: Column | None = None) -> Column:
        return F.substr(part["text"], start - part["start"] + 1, length)

    def redact_span(acc: Column, span: Column) -> Column:
        gap = span["start"] - acc["done"]
        tag = F.format_string("<%s>", F.upper(span["kind"]))
        fragment = F.when(
            gap >= 0, F.concat(slice_text(acc["done"], gap), tag)
        ).otherwise("")
        return build_state(
            F.concat(acc["text"], fragment), F.greatest(acc["done"], span["end"])
        )

    def build_state(text: Column, offset: Column) -> Column:
        return F.struct(text.alias("text"), offset.alias("done"))

    return F.aggregate(
        _sort_spans(part["spans"], lambda span: [span["start"]]),
        build_state(F.lit(""), part["start"]),
        redact_span,
        lambda acc: F.concat(acc["text"], slice_text(acc["done"])),
    )
