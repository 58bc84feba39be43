"""Document quality classification from a small labelled set using co-training (Blum and Mitchell, 1998).

Each label has two logistic classifiers, one on text features and one on metadata. In each round, both score
all unlabelled documents, and each trains on the other's high-confidence predictions. Both are calibrated on
held-out labels, so an uninformative view makes few confident predictions and contributes little to the
combined score.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import nested_literal, fill_null
from hopledger.llm.quality_views import (
    NUM_METADATA_FLAGS,
    NUM_TEXT_STATS,
    metadata_view,
    select_significant_terms,
    text_view,
)
from hopledger.llm.rows import unwrap_row, wrap_row
from hopledger.operators.picks import get_earliest_per_key
from hopledger.session import cut_lineage

_VIEWS = ("text", "metadata")
_CALIBRATION_SHARE = 5
_NEWTON_STEPS, _SETTLED = 50, 0.01
# Conjugate gradient stops at this fraction of the initial squared residual; the next Newton step corrects the rest.
_RESIDUAL_SHARE = 1e-4
# L2 penalties. Dense features vary by only a few tenths, so they need much larger weights than binary flags.
_MEASURE_PENALTY = 0.003
_FLAG_PENALTY = 0.3
_BIAS_PENALTY = 0.003


@dataclass(frozen=True)
class CoTrainingConfig:
    """Target labels and sample sizes for co-training.

    ``wanted`` maps each label column to its value for good documents. Classifiers are fitted on at most
    ``max_labels`` labelled documents, plus up to ``pseudo_labels`` more in each of ``exchanges`` rounds, all sampled
    by hash. A prediction becomes a pseudo-label if its calibrated probability reaches ``confidence`` under both the
    observed class prior and a balanced one.
    """

    wanted: Mapping[str, int] = field(
        default_factory=lambda: {"quality": 1, "toxic": 0}
    )
    metadata: Sequence[str] = ("source", "lang", "n_chars")
    max_labels: int = 10_000
    exchanges: int = 3
    pseudo_labels: int = 2_000
    confidence: float = 0.95


@dataclass(frozen=True)
class _FeatureMatrix:
    """A few ``dense`` columns followed by ``flags`` sparse binary columns in COO format (``rows``, ``columns``)."""

    dense: np.ndarray
    flags: int = 0
    rows: np.ndarray = field(default_factory=lambda: np.zeros(0, int))
    columns: np.ndarray = field(default_factory=lambda: np.zeros(0, int))

    def where(self, row_mask: np.ndarray) -> _FeatureMatrix:
        new_indices = np.cumsum(row_mask) - 1
        entry_mask = row_mask[self.rows]
        return _FeatureMatrix(
            self.dense[row_mask],
            self.flags,
            new_indices[self.rows[entry_mask]],
            self.columns[entry_mask],
        )

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, flag_weights = np.split(weights, [self.dense.shape[1]])
        return self.dense @ dense_weights + np.bincount(
            self.rows, flag_weights[self.columns], len(self.dense)
        )

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                weights @ self.dense,
                np.bincount(self.columns, weights[self.rows], self.flags),
            ]
        )


def _newton_step(
    features: _FeatureMatrix,
    variances: np.ndarray,
    penalty: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step with preconditioned conjugate gradient, which avoids materializing the Hessian."""
    diagonal = penalty + replace(features, dense=features.dense**2).column_sums(
        variances
    )
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient / diagonal
    initial_error = error = residual @ direction
    while error > _RESIDUAL_SHARE * initial_error:
        hessian_product = (
            features.column_sums(variances * features.row_sums(direction))
            + penalty * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return step


def _fit_logistic_regression(
    features: _FeatureMatrix, labels: np.ndarray, penalty: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression using damped Newton steps, with L2 regularization towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * features.row_sums(weights)).sum()
        return log_loss + penalty @ (weights - prior) ** 2 / 2

    weights = prior
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(features.row_sums(weights) / 2)) / 2
        gradient = features.column_sums(probabilities - labels) + penalty * (
            weights - prior
        )
        step = _newton_step(
            features, probabilities * (1 - probabilities), penalty, gradient
        )
        if gradient @ step < _SETTLED:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


@dataclass(frozen=True)
class ViewClassifier:
    """Linear classifier on one feature view that predicts the calibrated log-odds of a document passing."""

    bias: float
    measure_weights: list[float]
    flag_weights: list[float]

    @classmethod
    def fit(
        cls,
        views: pa.Array,
        passes: pa.Array,
        is_held_out: np.ndarray,
        shape: tuple[int, int],
    ) -> ViewClassifier:
        """Fit on the labelled training rows and calibrate on the held-out rows with Platt scaling (Platt, 1999)."""
        (num_measures, num_flags), is_labelled = shape, pc.is_valid(passes).to_numpy(
            zero_copy_only=False
        )
        views = views.filter(is_labelled)
        holdout_mask = is_held_out[is_labelled]
        labels = passes.drop_null().cast(pa.float64()).to_numpy()
        active_flags, columns = np.unique(
            pc.list_flatten(views.field("flags")).to_numpy(), return_inverse=True
        )
        dense = np.ones((len(views), 1 + num_measures))
        dense[:, 1:] = (
            pc.list_flatten(views.field("measures"))
            .to_numpy()
            .reshape(len(views), num_measures)
        )
        features = _FeatureMatrix(
            dense,
            len(active_flags),
            pc.list_parent_indices(views.field("flags")).to_numpy(),
            columns,
        )

        penalty = np.repeat(
            [_BIAS_PENALTY, _MEASURE_PENALTY, _FLAG_PENALTY],
            [1, num_measures, len(active_flags)],
        )
        weights = _fit_logistic_regression(
            features.where(~holdout_mask),
            labels[~holdout_mask],
            penalty,
            np.zeros(len(penalty)),
        )
        # Calibration rescales the logits around the base rate and is regularized towards leaving them unchanged.
        base_logit = _log_odds(labels[~holdout_mask])
        logits = _FeatureMatrix(
            np.column_stack(
                [
                    dense[holdout_mask, 0],
                    features.row_sums(weights)[holdout_mask] - base_logit,
                ]
            )
        )
        offset, scale = _fit_logistic_regression(
            logits, labels[holdout_mask], np.ones(2), np.array([base_logit, 1.0])
        )
        flag_weights = np.zeros(num_flags)
        flag_weights[active_flags] = scale * weights[1 + num_measures :]
        bias = float(offset + scale * (weights[0] - base_logit))
        return cls(
            bias,
            (scale * weights[1 : 1 + num_measures]).tolist(),
            flag_weights.tolist(),
        )

    def logit(self, view: Column) -> Column:
        """Return a Spark expression for the log-odds of a feature view."""
        flag_weights = nested_literal(self.flag_weights, "array<double>")
        contributions = F.concat(
            F.zip_with(
                view["measures"],
                nested_literal(self.measure_weights, "array<double>"),
                lambda x, w: x * w,
            ),
            F.transform(view["flags"], lambda flag: flag_weights[flag]),
        )
        return F.aggregate(contributions, F.lit(self.bias), lambda acc, x: acc + x)


def _log_odds(labels: np.ndarray) -> float:
    return math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))


def _with_views(
    df: DataFrame, terms: Sequence[int], metadata_columns: Sequence[str]
) -> DataFrame:
    fields = {
        name: df.schema["row"].dataType[name].dataType for name in metadata_columns
    }
    return df.withColumns(
        {
            "text": text_view("row.text", terms),
            "metadata": metadata_view(F.col("row"), fields),
        }
    )


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers and the prior log-odds of passing for each label, in ``settings.wanted`` order."""

    settings: CoTrainingConfig
    terms: list[int]
    classifiers: list[dict[str, ViewClassifier]]
    base_logits: list[float]
    pseudo_labels_received: dict[str, int]

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``<label>_score``, the probability that the label is 1, and a boolean ``kept`` column.

        A document is kept if its text is neither null nor blank and every label has its desired value with
        probability at least ``threshold``. Rows are scored independently, and all input columns are preserved unless
        an output column overwrites them. Null metadata is treated as a separate category. Texts are never truncated,
        and empty input produces an empty result.
        """
        df = _with_views(wrap_row(documents), self.terms, self.settings.metadata)
        # Assuming the views are conditionally independent given the label, their log-likelihood ratios add up.
        logits = [
            sum(
                classifier.logit(F.col(view))
                for view, classifier in view_classifiers.items()
            )
            - base_logit
            for view_classifiers, base_logit in zip(self.classifiers, self.base_logits)
        ]
        df = df.select(
            "row",
            F.array(*((1 + F.tanh(logit / 2)) / 2 for logit in logits)).alias(
                "chances"
            ),
        )
        scores = {
            f"{label}_score": (
                F.col("chances")[target]
                if desired_value
                else 1 - F.col("chances")[target]
            )
            for target, (label, desired_value) in enumerate(
                self.settings.wanted.items()
            )
        }
        has_text = fill_null(F.col("row.text").rlike(r"\S"), False)
        return unwrap_row(
            df, **scores, kept=has_text & (F.array_min("chances") >= threshold)
        )


def _aggregate_label_votes(
    labels: DataFrame, desired_values: Mapping[str, int]
) -> DataFrame:
    """Compute ``passes`` per ``doc_id`` by majority vote on each label, with null for a tie or no votes."""
    margins = (
        F.avg((F.col(label).cast("int") == value).cast("int")) - 0.5
        for label, value in desired_values.items()
    )
    passes = F.array(*(F.when(margin != 0, margin > 0) for margin in margins)).alias(
        "passes"
    )
    majority_labels = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(passes)
    return majority_labels.where(F.exists("passes", lambda label: label.isNotNull()))


def _sample_labelled_rows(df: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labelled rows, deduplicated by ID and then by text."""
    matched_labels = labels.join(df.select("doc_id").distinct(), "doc_id")
    sample = df.join(
        F.broadcast(
            matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        ),
        "doc_id",
    )
    sample = get_earliest_per_key(
        sample.withColumn("content", F.xxhash64("row.text")), ["doc_id"], ["content"]
    )
    return get_earliest_per_key(sample, ["content"], ["doc_id"])


def _select_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: list[dict[str, ViewClassifier]],
    base_logits: list[float],
    confidence: float,
) -> DataFrame:
    """Return documents for which at least one view provides a confident pseudo-label for the other."""
    margin = math.log(confidence / (1 - confidence))

    def to_pseudo_label(logit: Column, base_logit: Column) -> Column:
        passes = F.least(logit, logit - base_logit) >= margin
        fails = F.greatest(logit, logit - base_logit) <= -margin
        return F.when(passes | fails, passes)

    def predict_labels(view: str) -> Column:
        return F.zip_with(
            F.array(*(by_view[view].logit(F.col(view)) for by_view in classifiers)),
            F.lit(base_logits),
            to_pseudo_label,
        )

    label_columns = {
        f"for_{student}": predict_labels(teacher)
        for teacher, student in (_VIEWS, _VIEWS[::-1])
    }
    pseudo_labelled = unlabelled.withColumns(label_columns)
    return pseudo_labelled.where(
        F.exists(F.concat(*label_columns), lambda label: label.isNotNull())
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Co-train a model on partially labelled ``documents`` with ``doc_id``, ``text`` and the metadata columns.

    Duplicate labels are resolved by majority vote. Null labels, ties, and labels with a null or unknown ID are
    ignored. With no labels, every probability is 0.5, so all documents with non-blank text are kept by default.
    """
    df = wrap_row(documents).withColumn("doc_id", F.col("row.doc_id"))
    targets = range(len(config.wanted))
    majority_labels = cut_lineage(_aggregate_label_votes(labels, config.wanted))
    sample = cut_lineage(_sample_labelled_rows(df, majority_labels, config.max_labels))
    terms = select_significant_terms(sample.select("row.text", "passes"), len(targets))
    shapes = {"text": (NUM_TEXT_STATS, len(terms)), "metadata": (0, NUM_METADATA_FLAGS)}

    def featurize(input_df: DataFrame, *extra_columns: str) -> DataFrame:
        sampling_hash = F.xxhash64("doc_id", "row.text").alias("draw")
        return _with_views(input_df, terms, config.metadata).select(
            sampling_hash, *_VIEWS, *extra_columns
        )

    def fit_classifiers(examples: pa.Table) -> list[dict[str, ViewClassifier]]:
        indices = np.arange(len(examples))
        is_held_out = (indices < len(labelled)) & (
            indices % _CALIBRATION_SHARE == _CALIBRATION_SHARE - 1
        )

        def fit(view: str, target: int) -> ViewClassifier:
            passes = pc.list_element(examples[f"for_{view}"].combine_chunks(), target)
            return ViewClassifier.fit(
                examples[view].combine_chunks(), passes, is_held_out, shapes[view]
            )

        return [{view: fit(view, target) for view in _VIEWS} for target in targets]

    labelled = featurize(sample, "passes").withColumns(
        {f"for_{view}": F.col("passes") for view in _VIEWS}
    )
    examples = labelled = labelled.drop("passes").toArrow().sort_by("draw")
    known_labels = (
        pc.list_element(labelled["for_text"], target).drop_null().to_numpy()
        for target in targets
    )
    classifiers = fit_classifiers(examples)
    base_logits = [_log_odds(passes) for passes in known_labels]
    unlabelled = cut_lineage(
        featurize(df, "doc_id")
        .join(majority_labels, "doc_id", "left_anti")
        .drop("doc_id")
    )
    for _ in range(config.exchanges):
        candidates = _select_pseudo_labels(
            unlabelled, classifiers, base_logits, config.confidence
        )
        pseudo_labelled = (
            candidates.orderBy("draw").limit(config.pseudo_labels).toArrow()
        )
        if not len(pseudo_labelled):
            break
        unlabelled = unlabelled.where(
            F.col("draw") > pc.max(pseudo_labelled["draw"]).as_py()
        )
        examples = pa.concat_tables(
            [examples, pseudo_labelled], promote_options="permissive"
        )
        classifiers = fit_classifiers(examples)

    pseudo_label_counts = {
        view: pc.count(
            pc.list_flatten(examples[f"for_{view}"][len(labelled) :])
        ).as_py()
        for view in _VIEWS
    }
    return QualityModel(config, terms, classifiers, base_logits, pseudo_label_counts)
