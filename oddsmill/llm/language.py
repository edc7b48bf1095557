"""Language identification by sparse multinomial logistic regression on character n-grams.

Document frequencies are computed over all training documents. The weights are trained on a bounded
sample using follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., 2013):
tasks train on their shards in parallel, and their accumulators are averaged. A held-out split of
the sample is then used to calibrate the softmax temperature (Guo et al., 2017).

A language has weights only for the n-grams that occur in its own examples, so the training state
and the model scale with the sample size rather than with n-grams times languages.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from oddsmill.llm.batches import (
    MAX_BATCH_BYTES,
    Batches,
    bounded_slices,
    list_array,
    map_texts,
    sizes_to_offsets,
    select_texts,
    split_batches,
    to_utf8_bytes,
)
from oddsmill.llm.sampling import bounded_sample
from oddsmill.session import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
NUM_FEATURES = 1 << FEATURE_BITS

# These limits bound per-task memory regardless of the number of languages.
_PRODUCTS_PER_BATCH = 1 << 21
_MAX_BATCH_BYTES_TIMES_LANGUAGES = 1 << 27
_ROWS_PER_LEARNER = 2000
_CALIBRATION_MODULUS = 5
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL settings: learning rate `alpha / (beta + sqrt(sum(g^2)))` and elastic-net penalties."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.1
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from accumulated gradients `z` and squared gradients `n`."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class Slots:
    """CSR index of the (feature, class) pairs with a weight. `starts` holds per-feature offsets."""

    starts: np.ndarray
    labels: np.ndarray
    classes: int

    @classmethod
    def of(cls, keys: np.ndarray, num_classes: int) -> "Slots":
        """Build the index from sorted keys of the form `feature * num_classes + label`."""
        starts = sizes_to_offsets(
            np.bincount(keys // num_classes, minlength=NUM_FEATURES)
        )
        return cls(
            starts.astype(np.uint32), (keys % num_classes).astype(np.int32), num_classes
        )

    def sizes(self, features: np.ndarray) -> np.ndarray:
        """Return the number of slots for each feature."""
        return (self.starts.take(features + 1) - self.starts.take(features)).astype(
            np.int64
        )

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the features' slot indices and, for each slot, its index into `features`."""
        sizes = self.sizes(features)
        feature_idx = np.arange(len(features)).repeat(sizes)
        shifts = self.starts.take(features) - sizes_to_offsets(sizes)[:-1]
        return np.arange(len(feature_idx)) + shifts.take(feature_idx), feature_idx


@dataclass(frozen=True)
class LanguageModel:
    """Sparse classifier with non-zero weights indexed by (hashed n-gram, language) `slots`."""

    languages: tuple[str, ...]
    idf: np.ndarray
    slots: Slots
    weights: np.ndarray
    temperature: float = 1.0

    @property
    def slab_bytes(self) -> int:
        """The maximum number of text bytes to score per batch."""
        return min(
            MAX_BATCH_BYTES, _MAX_BATCH_BYTES_TIMES_LANGUAGES // self.slots.classes
        )

    def logits(self, texts: list[bytes]) -> np.ndarray:
        """Return temperature-scaled logits with one row per text and one column per language."""
        rows, features, values = _tf_idf(texts, self.idf)
        sums = np.zeros(len(texts) * self.slots.classes)
        for chunk in bounded_slices(self.slots.sizes(features), _PRODUCTS_PER_BATCH):
            slot_idx, feature_idx = self.slots.find(features[chunk])
            flat_idx = rows[chunk].take(
                feature_idx
            ) * self.slots.classes + self.slots.labels.take(slot_idx)
            products = values[chunk].take(feature_idx) * self.weights.take(slot_idx)
            sums += np.bincount(flat_idx, products, len(sums))
        return sums.reshape(len(texts), -1) / self.temperature


def train_language_model(
    docs: DataFrame, sample_rows: int = 10_000, ftrl: FtrlParams = FtrlParams()
) -> LanguageModel:
    """Train a model on the rows of `docs` (`doc_id`, `text`, `lang`) with a non-null language.

    The weights and temperature are fitted on at most `sample_rows` whole documents, stratified so
    that rare languages are represented as well as possible. Allow about ten rows per language; if
    there are more languages than rows, only the most frequent are sampled. Duplicate rows are
    sampled once. Without labelled rows, the result is an empty model with no languages.
    """
    labelled = docs.where(col("lang").isNotNull()).select("doc_id", "text", "lang")
    lang_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    class_sizes = dict(sorted(lang_counts.take(sample_rows)))
    if not class_sizes:
        return LanguageModel(
            (), np.ones(NUM_FEATURES), Slots.of(np.zeros(0, int), 1), np.zeros(0)
        )

    idf = np.log((1 + labelled.count()) / (1 + _document_frequencies(labelled))) + 1
    labels = np.arange(len(class_sizes), dtype=np.int32)
    class_table = pa.table(
        {
            "lang": list(class_sizes),
            "label": labels,
            "peers": list(class_sizes.values()),
        }
    )
    examples = labelled.join(
        broadcast(docs.sparkSession.createDataFrame(class_table)), "lang"
    )
    class_size = col("peers")
    sample = materialize(
        bounded_sample(examples, "doc_id", sample_rows, class_size), "sample"
    )

    # Languages with very few documents need all of them for training, so none are held out.
    is_holdout = (class_size >= _CALIBRATION_MODULUS) & (
        xxhash64("doc_id") % _CALIBRATION_MODULUS == 0
    )
    idf = idf.astype(np.float32)
    slots, weights = _fit_weights(
        sample.where(~is_holdout), idf, len(class_sizes), ftrl
    )
    model = LanguageModel(tuple(class_sizes), idf, slots, weights)
    return replace(model, temperature=_fit_temperature(sample.where(is_holdout), model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, `lang_pred` and its probability `score` for every row.

    Duplicate rows are preserved. Predictions depend only on the text, which is never truncated. If
    the text is null or has no letters, or the model has no languages, the prediction is `und` with
    score 0. Ties are broken alphabetically.
    """

    def predict_batch(texts: list[bytes]) -> list:
        if not model.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        probs = _softmax(model.logits(texts))
        has_letters = [
            any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
        ]
        predictions = np.array(model.languages, object)[probs.argmax(axis=1)]
        return [
            np.where(has_letters, predictions, UNDETERMINED),
            probs.max(axis=1) * has_letters,
        ]

    return map_texts(
        docs, predict_batch, "lang_pred string, score double", keep, model.slab_bytes
    )


def _ngram_keys(texts: list[str], max_starts: float = math.inf) -> np.ndarray:
    """Return packed (row, feature) keys of n-grams starting in the first `max_starts` positions."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in texts]
    )
    keys = []
    hashes = np.zeros(len(code_points), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        count = min(max_starts, len(code_points[offset:]))
        prefix_hashes = hashes[:count]
        hashes = (
            (prefix_hashes ^ prefix_hashes >> 15) + code_points[offset:][:count] + 1
        ) * _GOLDEN_RATIO
        within_row = rows[:count] == rows[offset:][:count]
        keys.append(
            (rows[:count] << FEATURE_BITS | hashes >> (32 - FEATURE_BITS))[within_row]
        )
    return np.concatenate(keys)


def _ngram_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, feature, count) arrays for a batch's lowercased n-grams, sorted by row."""
    padded = [
        f" {text.decode(errors='replace').lower()} " if text else "" for text in texts
    ]
    if len(texts) > 1:
        keys, counts = np.unique(_ngram_keys(padded), return_counts=True)
    else:
        # A text in a batch of its own can be arbitrarily long, so process it in chunks.
        histogram = np.zeros(NUM_FEATURES, np.int64)
        for start in range(0, len(padded[0]), MAX_BATCH_BYTES):
            chunk = padded[0][start : start + MAX_BATCH_BYTES + MAX_NGRAM_LENGTH]
            histogram += np.bincount(
                _ngram_keys([chunk], MAX_BATCH_BYTES), minlength=NUM_FEATURES
            )
        keys = np.flatnonzero(histogram)
        counts = histogram[histogram > 0]
    keys = keys.astype(np.int64)
    return keys >> FEATURE_BITS, keys & (NUM_FEATURES - 1), counts


def _tf_idf(
    texts: list[bytes], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors with sublinear TF, as (row, feature, value) arrays."""
    rows, features, counts = _ngram_counts(texts)
    values = (1 + np.log(counts)) * idf[features]
    return rows, features, values / np.sqrt(np.bincount(rows, values * values))[rows]


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        doc_counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in split_batches(batches):
            doc_counts += np.bincount(
                _ngram_counts(to_utf8_bytes(batch))[1], minlength=NUM_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "docs": doc_counts[doc_counts > 0]}
        )

    partial_counts = select_texts(docs, ()).mapInArrow(
        count_partition, "feature long, docs long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["docs"].to_numpy(), NUM_FEATURES
    )


def _fit_weights(
    sample: DataFrame, idf: np.ndarray, num_classes: int, ftrl: FtrlParams
) -> tuple[Slots, np.ndarray]:
    def vectorise(texts: list[bytes]) -> list:
        rows, features, values = _tf_idf(texts, idf)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return [
            list_array(array, offsets)
            for array in (features.astype("i4"), values.astype("f4"))
        ]

    def train_shard(examples: pa.Table) -> pa.Table:
        keys = _observed_slot_keys(examples, num_classes)
        z, n = _train_ftrl(examples.sort_by("turn"), Slots.of(keys, num_classes), ftrl)
        return pa.table({"slot": keys, "z": z, "n": n})

    num_learners = max(1, math.ceil(sample.count() / _ROWS_PER_LEARNER))
    shuffle_key = xxhash64("doc_id", lit("turn"))
    vector_schema = "features array<int>, values array<float>"
    averaged = (
        map_texts(sample, vectorise, vector_schema, ["doc_id", "label"])
        .withColumns(
            {"turn": shuffle_key, "learner": pmod(shuffle_key, lit(num_learners))}
        )
        .repartition(num_learners, "learner")
        .groupBy("learner")
        .applyInArrow(train_shard, "slot long, z float, n float")
        .groupBy("slot")
        .agg(*((F.sum(name) / num_learners).alias(name) for name in "zn"))
        .where(F.abs("z") > ftrl.l1)
        .toArrow()
    )
    keys, z, n = (column.to_numpy() for column in averaged.sort_by("slot").columns)
    return Slots.of(keys, num_classes), ftrl.weights(z, n).astype(np.float32)


def _observed_slot_keys(examples: pa.Table, num_classes: int) -> np.ndarray:
    """Return the sorted slot keys of the (feature, class) pairs that occur in `examples`."""
    keys = []
    for label in pc.unique(examples["label"]):
        features = pc.list_flatten(
            examples["features"].filter(pc.equal(examples["label"], label))
        )
        keys.append(
            pc.unique(features).to_numpy().astype(np.int64) * num_classes
            + label.as_py()
        )
    return np.sort(np.concatenate(keys))


def _train_ftrl(examples: pa.Table, slots: Slots, ftrl: FtrlParams) -> np.ndarray:
    """Run online FTRL, one example at a time, and return each slot's accumulators `z` and `n`."""
    z, n = state = np.zeros((2, len(slots.labels)), np.float32)
    for _ in range(ftrl.epochs):
        for label, features, values in zip(
            *examples.select(["label", "features", "values"])
        ):
            slot_idx, feature_idx = slots.find(features.values.to_numpy())
            labels = slots.labels.take(slot_idx)
            values = values.values.to_numpy().take(feature_idx)
            old_z, old_n = z.take(slot_idx), n.take(slot_idx)
            weights = ftrl.weights(old_z, old_n)
            error = _softmax(
                np.bincount(labels, values * weights, slots.classes)
            ).astype("f4")
            error[label.as_py()] -= 1
            gradient = values * error.take(labels)
            n[slot_idx] = new_n = old_n + gradient * gradient
            sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / ftrl.alpha
            z[slot_idx] = old_z + gradient - sigma * weights
    return state


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss on the holdout set.

    As in Platt scaling, the targets are smoothed to allow for one unseen error, so that a sample
    without errors does not drive the temperature to zero.
    """
    num_classes = len(model.languages)

    def score_batch(texts: list[bytes]) -> list:
        return [
            list_array(
                model.logits(texts).ravel(), np.arange(len(texts) + 1) * num_classes
            )
        ]

    scored = map_texts(
        holdout, score_batch, "logits array<double>", ["label"], model.slab_bytes
    )
    if not len(scored := scored.toArrow()):
        return 1.0
    logits = np.stack(scored["logits"].to_numpy())
    smoothing = 1 / (len(scored) + 2)
    label_logits = logits[np.arange(len(scored)), scored["label"].to_numpy()]
    target_logit_sum = (
        1 - smoothing
    ) * label_logits.sum() + smoothing / num_classes * logits.sum()

    def loss(temperature: float) -> float:
        return (
            np.logaddexp.reduce(logits / temperature, axis=1).sum()
            - target_logit_sum / temperature
        )

    # The loss is unimodal, so binary search for the first grid point where it stops decreasing.
    grid = np.geomspace(0.05, 20, 241)
    best = bisect_left(
        range(len(grid) - 1), True, key=lambda i: loss(grid[i]) <= loss(grid[i + 1])
    )
    return float(grid[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
