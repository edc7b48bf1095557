"""Test the quality classifier's held-out accuracy, attention weights and gradients."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oddsmill.llm import quality, queries
from oddsmill.llm.passages import NUM_FEATURES, PASSAGE_BYTES, extract_passage_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    make_documents_df,
    make_df,
    generate_text,
    read_stored_rows,
)

LETTERS = tuple("abcdefgh")


def make_text_with_noise(seed: int, num_passages: int, noisy_index: int | None) -> str:
    """Generate full-length passages, adding synthetic noise to the one at `noisy_index` if given."""
    passages = [
        generate_text(seed * 10_000 + i, 150, LETTERS) for i in range(num_passages)
    ]
    if noisy_index is not None:
        passages[noisy_index] = passages[noisy_index].replace(" ", "### ")
    return "".join(passage[:PASSAGE_BYTES] for passage in passages)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (i, make_text_with_noise(i, 3 + i % 40, None if i % 2 else i % 3))
        for i in range(200)
    ]
    labels = [(i, i % 2) for i in range(200)]
    labels += [*labels[:5], (None, 1), (200, None), (201, 0), (999, 1)]
    docs += [*docs[:5], (None, "a"), (200, "b"), (201, None)]
    return quality.train_quality_model(
        make_documents_df(spark, docs), make_labels_df(spark, labels)
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    true_labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in true_labels.items()
    ]
    labels_table = pa.table({"doc_id": list(true_labels), "quality": corrupted_labels})
    pq.write_table(labels_table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    predictions = {
        row.doc_id: row
        for row in queries.quality_classifier(spark, str(tmp_path)).collect()
    }
    assert len(predictions) == len(read_stored_rows(sample_dir, "documents", "doc_id"))
    assert all(row.predicted == (row.score >= 0.7) for row in predictions.values())
    assert all(
        predictions[doc_id].held_out == (doc_id in held_out_ids)
        for doc_id in true_labels
    )
    for label, min_recall in ((1, 0.95), (0, 0.8)):
        is_correct = [
            predictions[i].predicted == label
            for i in held_out_ids
            if true_labels[i] == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_attention_peaks_on_noisy_passage(spark, model):
    rows = [
        (0, make_text_with_noise(500, 30, None)),
        (1, make_text_with_noise(500, 30, 29)),
    ]
    clean, noisy = (
        quality.score_quality(make_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert clean.score > 0.9 and noisy.score < 0.1
    assert np.argmax(noisy.attention) == 29 and sum(noisy.attention) == pytest.approx(
        1, abs=1e-5
    )


def test_scores_edge_case_rows(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(3, 500_000, LETTERS)]),
        (None, "a"),
        (None, "a"),
    ]
    scored_rows = quality.score_quality(make_documents_df(spark, rows), model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    by_id = {row.doc_id: row for row in scored_rows}
    assert by_id[0].score == pytest.approx(by_id[1].score) and by_id[0].attention == [1]
    assert (
        len(by_id[9].attention) >= len(rows[9][1]) / PASSAGE_BYTES
        and by_id[9].score > 0.9
    )


def test_empty_documents_or_labels(spark, model):
    assert quality.score_quality(make_documents_df(spark, []), model).collect() == []
    docs_df = make_documents_df(spark, [(1, "a")])
    untrained_model = quality.train_quality_model(docs_df, make_labels_df(spark, []))
    assert_rows_equal(
        quality.score_quality(docs_df, untrained_model), [(1, 0.5, [1.0])]
    )


def test_passage_features_cover_full_text_and_are_batch_independent():
    texts = [
        b"",
        b"the same words again " * 40,
        generate_text(1, 20_000).encode(),
        b"the same words ",
        b"",
    ]
    batch_features, offsets = extract_passage_features(texts)
    for text, features in zip(texts, np.split(batch_features, offsets[1:-1])):
        assert np.array_equal(features, extract_passage_features([text])[0])
        assert np.square(features[:, -1]).sum() * PASSAGE_BYTES == pytest.approx(
            len(text), rel=1e-5
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: w.shape for name, w in quality._init_weights(rng).items()}
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    passages = rng.normal(size=(9, NUM_FEATURES))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed_model = quality.QualityModel({**weights, name: weights[name] + delta})
        return -np.log(
            abs(1 - labels - perturbed_model.forward(passages, offsets).score)
        ).mean()

    gradients = quality.QualityModel(weights).gradients(passages, offsets, labels)
    for name, gradient in gradients.items():
        delta = rng.normal(0, 1e-6, shapes[name])
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-4)


def test_sharded_training_on_long_documents_collects_only_averages(spark, monkeypatch):
    docs = [
        (i, make_text_with_noise(i, 3 + i % 9, None if i % 2 else i % 3))
        for i in range(200)
    ]
    docs += [
        (200, make_text_with_noise(1, 30, 7) * 90),
        (201, make_text_with_noise(2, 30, None) * 90),
    ]
    assert len(docs[-1][1]) > 1_000_000
    docs_df = make_documents_df(spark, docs)
    labels_df = make_labels_df(spark, [(i, i % 2) for i, _ in docs])
    collected_tables = []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    model = quality.train_quality_model(
        docs_df, labels_df, steps=240, passages_per_share=2_500
    )
    assert (
        len(collected_tables) == 5
        and max(table.nbytes for table in collected_tables) < 500_000
    )
    scores = dict(
        quality.score_quality(docs_df, model).select("doc_id", "score").collect()
    )
    assert all(abs(score - doc_id % 2) < 0.3 for doc_id, score in scores.items())


def test_scores_match_unvectorized_reference(spark, model):
    def vecmat(vector, matrix) -> list[float]:
        return [math.fsum(a * b for a, b in zip(vector, column)) for column in matrix.T]

    def sigmoid(x: float) -> float:
        return 1 / (1 + math.exp(-x))

    weights = model.weights
    texts = ["", "a b", make_text_with_noise(7, 5, 2), make_text_with_noise(8, 4, None)]
    for row in quality.score_quality(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        exp_scores, logits = [], []
        for passage in extract_passage_features([texts[row.doc_id].encode()])[0]:
            projection = vecmat(
                (passage - model.mean) / model.scale, weights["encoder"]
            )
            hidden = [
                math.tanh(x + bias)
                for x, bias in zip(projection, weights["encoder_bias"])
            ]
            gate_terms = zip(
                vecmat(hidden, weights["value"]),
                vecmat(hidden, weights["gate"]),
                weights["attention"],
            )
            exp_scores.append(
                math.exp(sum(math.tanh(v) * sigmoid(u) * a for v, u, a in gate_terms))
            )
            logits += vecmat(hidden, weights["output"][:, None])
        attention = [value / sum(exp_scores) for value in exp_scores]
        assert row.attention == pytest.approx(attention, abs=1e-5)
        expected = sigmoid(math.sumprod(attention, logits) + weights["output_bias"][0])
        assert row.score == pytest.approx(expected, abs=1e-5)
