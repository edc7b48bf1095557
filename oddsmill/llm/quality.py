"""Document quality classifier: multiple-instance learning with gated attention (Ilse et al., 2018).

A document is a bag of passages, and only the bag has a label. Each passage x is encoded as
h = tanh(Ex). Its attention weight is the softmax, over the bag, of dot(w, tanh(Vh) * sigmoid(Uh)).
A logistic unit scores the attention-weighted sum of the encodings. All layers are trained jointly.

Passages stay on the executors. The sample is split into shards of bounded size, which train in
parallel and periodically average their weights (federated averaging, McMahan et al., 2017). Only
those averages are collected to the driver.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, size, xxhash64

from oddsmill.llm.batches import list_array, map_texts, sizes_to_offsets
from oddsmill.llm.passages import NUM_FEATURES, extract_passage_features
from oddsmill.llm.sampling import bounded_sample
from oddsmill.session import materialize

ENCODING_WIDTH = 32
ATTENTION_WIDTH = 16
PASSAGES_PER_SHARD = 1 << 16

_BAGS_PER_STEP = 64
_AVERAGING_INTERVAL = 60
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.002
# Added to each feature's standard deviation so that standardising does not blow up rare features.
_MIN_SCALE = 0.05


class ForwardPass(NamedTuple):
    """Activations of a forward pass: four per-passage arrays, then two per-bag arrays."""

    encoded: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Network weights, plus the mean and scale used to standardise passage features."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray | float = 0.0
    scale: np.ndarray | float = 1.0

    def forward(self, passages: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        """Score the bags delimited by consecutive offsets. Bags must be non-empty."""
        w = self.weights
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        encoded = np.tanh(
            (passages - self.mean) / self.scale @ w["encoder"] + w["encoder_bias"]
        )
        value = np.tanh(encoded @ w["value"])
        gate = _sigmoid(encoded @ w["gate"])
        energy = (value * gate) @ w["attention"]
        exp_energy = np.exp(energy - np.maximum.reduceat(energy, starts).repeat(sizes))
        attention = exp_energy / np.add.reduceat(exp_energy, starts).repeat(sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        score = _sigmoid(pooled @ w["output"] + w["output_bias"])
        return ForwardPass(encoded, value, gate, attention, pooled, score)

    def gradients(
        self, passages: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the bags' mean log loss with respect to each weight."""
        w, sizes = self.weights, np.diff(offsets)
        encoded, value, gate, attention, pooled, score = self.forward(passages, offsets)
        d_logit = (score - labels) / len(labels)
        d_passage = d_logit.repeat(sizes) * attention
        d_energy = d_passage * ((encoded - pooled.repeat(sizes, axis=0)) @ w["output"])
        d_gated = np.outer(d_energy, w["attention"])
        d_value = d_gated * gate * (1 - value**2)
        d_gate = d_gated * value * gate * (1 - gate)
        d_encoded = (
            np.outer(d_passage, w["output"])
            + d_value @ w["value"].T
            + d_gate @ w["gate"].T
        )
        d_encoded *= 1 - encoded**2
        return {
            "encoder": ((passages - self.mean) / self.scale).T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "value": encoded.T @ d_value,
            "gate": encoded.T @ d_gate,
            "attention": d_energy @ (value * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    steps: int = 600,
    passages_per_share: int = PASSAGES_PER_SHARD,
) -> QualityModel:
    """Train a model to predict `labels.quality` (0 or 1) from at most `sample_rows` documents.

    Null labels and labels with no matching document are ignored, and duplicate rows count once.
    Texts of any length are used in full. With no training data, the model scores everything 0.5.
    """
    valid_labels = labels.where(col("quality").isin(0, 1)).select("doc_id", "quality")
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    matched = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi").coalesce(
        parallelism
    )
    selected = broadcast(
        bounded_sample(materialize(matched, "labels"), "doc_id", sample_rows)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(selected, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    sample = materialize(sample.coalesce(parallelism), "sample")

    def featurize_batch(texts: list[bytes]) -> list:
        passages, offsets = extract_passage_features(texts)
        return [list_array(passages.ravel(), offsets * NUM_FEATURES)]

    features = map_texts(
        sample, featurize_batch, "bag array<float>", ["doc_id", "quality"]
    )
    bags = materialize(features, "bags")
    num_bags, num_values = bags.agg(count("*"), F.sum(size("bag"))).first()
    if not num_bags:
        return QualityModel(_init_weights(np.random.default_rng(0)))
    num_shards = min(
        num_bags, math.ceil(num_values / NUM_FEATURES / passages_per_share)
    )
    shard = pmod(xxhash64("doc_id"), lit(num_shards))
    return _fit(
        bags.withColumn("share", shard).repartition(num_shards, "share"),
        num_shards,
        steps,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, `score` and `attention` for every row, including duplicates.

    `score` is the probability of label 1, computed from all passages of the text. `attention` holds
    each passage's weight in that score. A null text is scored as empty, which is a single passage.
    """

    def score_batch(texts: list[bytes]) -> list:
        passages, offsets = extract_passage_features(texts)
        result = model.forward(passages, offsets)
        return [
            result.score.astype(float),
            list_array(result.attention.astype("f4"), offsets),
        ]

    return map_texts(docs, score_batch, "score double, attention array<float>", keep)


def _fit(bags: DataFrame, num_shards: int, steps: int) -> QualityModel:
    """Minimise the L2-regularised log loss using Adam with linear learning rate decay."""
    initial = _init_weights(np.random.default_rng(0))
    mean, mean_square = (
        _average_over_shards(bags, _feature_moments)
        .reshape(2, NUM_FEATURES)
        .astype(np.float32)
    )
    scale = np.sqrt(np.maximum(mean_square - mean**2, 0)) + _MIN_SCALE

    def build_model(flat: np.ndarray) -> QualityModel:
        parts = np.split(
            flat, sizes_to_offsets([weight.size for weight in initial.values()])[1:-1]
        )
        views = {
            name: part.reshape(initial[name].shape)
            for name, part in zip(initial, parts)
        }
        return QualityModel(views, mean, scale)

    def train_shard(
        state: np.ndarray, step_range: range, bags: list, labels: np.ndarray
    ) -> np.ndarray:
        weights, first_moment, second_moment = state = state.copy()
        model = build_model(weights)
        rng = np.random.default_rng(step_range.start)
        for step in step_range:
            batch_indices = rng.integers(
                len(bags), size=math.ceil(_BAGS_PER_STEP / num_shards)
            )
            passages = np.concatenate([bags[row] for row in batch_indices])
            offsets = sizes_to_offsets([len(bags[row]) for row in batch_indices])
            gradient = _flatten_weights(
                model.gradients(passages, offsets, labels[batch_indices])
            )
            gradient += _WEIGHT_DECAY * weights
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            lr = _LEARNING_RATE * (1 - step / (steps + 1))
            bias_correction = np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            weights -= (
                lr * bias_correction * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
        return state

    state = np.pad(_flatten_weights(initial)[None], ((0, 2), (0, 0)))
    steps_per_round = _AVERAGING_INTERVAL if num_shards > 1 else max(steps, 1)
    for start in range(1, steps + 1, steps_per_round):
        step_range = range(start, min(start + steps_per_round, steps + 1))
        state = _average_over_shards(
            bags, partial(train_shard, state, step_range)
        ).reshape(state.shape)
    return build_model(state[0])


def _average_over_shards(
    bags: DataFrame, compute: Callable[[list, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `compute` to each shard's bags and labels, and return the mean weighted by bag count."""

    def compute_totals(shard: pa.Table) -> pa.Table:
        order = np.argsort(shard["doc_id"].to_numpy())
        shard_bags = [
            shard["bag"][row].values.to_numpy().reshape(-1, NUM_FEATURES)
            for row in order.tolist()
        ]
        totals = compute(
            shard_bags, shard["quality"].to_numpy()[order]
        ).ravel() * float(len(shard_bags))
        slots = np.arange(len(totals))
        return pa.table(
            {
                "slot": slots,
                "total": totals,
                "bags": np.full_like(slots, len(shard_bags)),
            }
        )

    partials = bags.groupBy("share").applyInArrow(
        compute_totals, "slot long, total double, bags long"
    )
    means = partials.groupBy("slot").agg((F.sum("total") / F.sum("bags")).alias("mean"))
    return means.toArrow().sort_by("slot")["mean"].to_numpy()


def _feature_moments(bags: list[np.ndarray], _: np.ndarray) -> np.ndarray:
    return np.mean(
        [[bag.mean(axis=0), np.square(bag).mean(axis=0)] for bag in bags], 0, float
    )


def _flatten_weights(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weight.ravel() for weight in weights.values()])


def _init_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": sample_normal(NUM_FEATURES, ENCODING_WIDTH),
        "encoder_bias": np.zeros(ENCODING_WIDTH),
        "value": sample_normal(ENCODING_WIDTH, ATTENTION_WIDTH),
        "gate": sample_normal(ENCODING_WIDTH, ATTENTION_WIDTH),
        "attention": sample_normal(ATTENTION_WIDTH),
        "output": np.zeros(ENCODING_WIDTH),
        "output_bias": np.zeros(1),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
