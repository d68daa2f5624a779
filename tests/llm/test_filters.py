"""Test repetition rules against a Python reference, and both classifiers on held-out documents."""

import re
import zlib
from collections import Counter
from dataclasses import replace
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, physical_plan
from tests.llm import samples
from trendstream.llm import language, quality, queries, suffix_arrays
from trendstream.llm.convnet import (
    ByteNet,
    NetworkConfig,
    mean_pool_by_document,
    softmax,
)
from trendstream.llm.corpus import WORD_PATTERN
from trendstream.llm.repetition import apply_repetition_rules

LANGUAGES = tuple(samples.SYLLABLES)
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "covered_chars",
]


def reference_metrics(text):
    words = re.findall(WORD_PATTERN, text := text or "")
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]

    def find_repeated_positions(n):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return {start + offset for start in starts for offset in range(n)}

    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(find_repeated_positions(3)),
        sum(len(words[i]) for i in find_repeated_positions(10)),
    )


@given(st.lists(st.integers(0, 2), max_size=60), st.sampled_from([0, 3, 9]))
def test_suffix_array_and_repeat_lengths_match_brute_force(symbols, sentinel):
    symbols = [2 * symbol + 2 for symbol in symbols] + [sentinel]
    suffixes = [symbols[start:] for start in range(len(symbols))]
    suffix_array = suffix_arrays.build_suffix_array(np.array(symbols))
    assert [suffixes[start] for start in suffix_array] == sorted(suffixes)
    assert suffix_arrays.longest_repeat_lengths(np.array(symbols)).tolist() == [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes
                if other != suffix
            ),
            default=0,
        )
        for suffix in suffixes
    ]


def test_repetition_metrics_match_reference_on_sample_and_edge_cases(spark, data_root):
    sample_texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    rows = [
        *samples.edge_case_rows(),
        *enumerate([*sample_texts, "a b " * 40_000], 1000),
    ]
    conflicting_df = samples.documents(spark, rows).withColumn("n_words", F.lit("old"))
    metrics_df = apply_repetition_rules(conflicting_df)
    assert "Exchange" not in physical_plan(metrics_df)
    assert physical_plan(metrics_df).count("ArrowEvalPython") == 1
    assert_rows_equal(
        metrics_df[["doc_id", *METRIC_COLUMNS]],
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )


def test_each_threshold_rejects_independently(spark):
    def make_repetitive_text(lengths):
        passages = [
            samples.prose(length, f"passage {n}") for n, length in enumerate(lengths)
        ]
        return " ".join(
            [samples.prose(150, 0), *(f"{p} {n}" for n, p in enumerate(passages * 2))]
        )

    texts = [
        make_repetitive_text([20]),
        make_repetitive_text([12] * 6),
        samples.prose(49, 0),
        "again " * 60,
    ]
    texts.append(samples.prose(150, 0) + " on" * 60)
    metrics_df = apply_repetition_rules(samples.documents(spark, texts))
    assert_rows_equal(
        metrics_df.where("doc_id != 2").select(
            "doc_id", "longest_repeat", "base_failed", "kept"
        ),
        [
            (0, 20, False, True),
            (1, 12, False, False),
            (3, 59, True, False),
            (4, 59, False, False),
        ],
    )
    assert metrics_df.where("doc_id = 2").first().base_failed


@given(st.lists(st.binary(max_size=40), min_size=1, max_size=4), st.integers(0, 3))
def test_windows_cover_all_bytes_without_crossing_documents(texts, overlap):
    windows, counts = ByteNet(NetworkConfig(window=8, overlap=overlap), 2).windows(
        pa.array(texts)
    )
    for text, doc_windows in zip(texts, np.split(windows, np.cumsum(counts))):
        chunks = [bytes(window[window < 256].tolist()) for window in doc_windows]
        starts = [*range(0, len(text) - 8, 8 - overlap), max(len(text) - 8, 0)]
        assert chunks == [text[start : start + 8] for start in starts]


def test_gradients_match_finite_differences():
    network = ByteNet(NetworkConfig(window=12), 3)
    rng = np.random.default_rng(0)
    network.weights["output"] = rng.normal(size=network.weights["output"].shape)
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    windows, counts = network.windows(
        pa.array([rng.bytes(size) for size in (30, 12, 50)])
    )
    labels = np.array([2, 0, 1])

    def compute_perturbed_loss(name, delta):
        network.weights[name] += delta
        probabilities = softmax(mean_pool_by_document(network.logits(windows), counts))
        network.weights[name] -= delta
        return -np.log(probabilities[np.arange(3), labels]).mean()

    for name, gradient in network.gradients(windows, counts, labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        loss_diff = (
            compute_perturbed_loss(name, delta) - compute_perturbed_loss(name, -delta)
        ) / 2
        assert loss_diff != 0 and loss_diff == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


def test_language_accuracy_on_held_out_documents(spark, data_root):
    ground_truth = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pandas()
    result = (
        queries.language_predictions(spark, str(data_root / "sf0.01"))
        .toPandas()
        .merge(ground_truth)
    )
    assert len(result) == len(ground_truth) and result.score.between(0, 1).all()
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.97


def test_language_id_handles_rare_languages_long_texts_and_edge_cases(spark):
    langs = ["aa"] * 600 + ["bb"] * 50 + ["cc"] * 4
    labelled_rows = [
        (n, samples.prose(40, n, lang), lang) for n, lang in enumerate(langs)
    ]
    labelled_rows += [
        (None, None, "aa"),
        (700, "123", "digits"),
        (701, "no label", None),
    ]
    training_df = samples.documents(spark, labelled_rows)
    config = replace(language.LANGUAGE_MODEL_CONFIG, steps=80)
    model, repartitioned_model = (
        language.train_language_model(df, sample_documents=100, design=config)
        for df in (training_df, training_df.repartition(5))
    )
    assert model.languages == ("aa", "bb", "cc")
    assert (
        model.network.weights["filters"]
        == repartitioned_model.network.weights["filters"]
    ).all()

    mixed_language_text = (
        samples.prose(1000, 0, "aa") + " " + samples.prose(9000, 0, "bb")
    )
    rows = [
        *samples.edge_case_rows(),
        (500, mixed_language_text),
        (501, samples.prose(30, "new", "cc")),
    ]
    conflicting_df = samples.documents(spark, rows).withColumn("score", F.lit("old"))
    predictions = language.identify_language(conflicting_df, model).collect()
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter
    assert [row.lang_pred for row in predictions[-2:]] == ["bb", "cc"]
    filtered_df = language.filter_by_language_score(conflicting_df, model)
    expected = [(row.doc_id, "old") for row in predictions if row.score >= 0.5]
    assert_rows_equal(filtered_df[["doc_id", "score"]], expected)


def test_language_filter_keeps_clean_multilingual_text(spark):
    labelled_rows = [
        (n, samples.prose(40, n, lang), lang)
        for n, lang in enumerate([*LANGUAGES] * 20)
    ]
    config = replace(language.LANGUAGE_MODEL_CONFIG, steps=80)
    model = language.train_language_model(
        samples.documents(spark, labelled_rows), design=config
    )
    multilingual_text = "\n".join(
        samples.prose(300, "notice", lang) for lang in ("aa", *LANGUAGES)
    )
    docs = samples.documents(spark, [multilingual_text, "12 34", None])
    prediction = language.identify_language(docs, model).first()
    assert prediction.score < 0.5 and prediction.recognized > 0.9
    filtered_df = language.filter_by_language_score(docs, model)
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_rows_equal(filtered_df[["doc_id"]], [(0,)])


def test_quality_predictions_on_held_out_documents(spark, data_root):
    ground_truth = pq.read_table(data_root / "sf0.01" / "labels.parquet").to_pandas()
    result = queries.quality_scores(spark, str(data_root / "sf0.01")).toPandas()
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (result.predicted == (result.score >= 0.3)).all()
    pass_rate = (
        result[result.held_out].merge(ground_truth).groupby("quality").predicted.mean()
    )
    assert pass_rate[1] >= 0.97 and pass_rate[0] <= 0.2


def test_quality_scoring_handles_long_texts_and_edge_cases(spark):
    def make_noisy_text(count, seed):
        return "!! ".join(samples.words(count, seed)).upper()

    texts = [(make_noisy_text if n % 2 else samples.prose)(60, n) for n in range(80)]
    label_rows = [(n, 1 - n % 2) for n in range(80)] + [
        (1, 1),
        (None, 1),
        (2, None),
        (999, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    config = replace(quality.QUALITY_MODEL_CONFIG, steps=60)
    training_df = samples.documents(spark, texts).withColumn("quality", F.lit("old"))
    model = quality.train_quality_model(
        training_df, labels_df, sample_documents=50, design=config
    )

    mostly_noisy_text = (
        samples.prose(500, "start") + " " + make_noisy_text(9000, "rest")
    )
    mostly_clean_text = (
        make_noisy_text(500, "start") + " " + samples.prose(9000, "rest")
    )
    rows = [
        *samples.edge_case_rows(),
        (500, mostly_noisy_text),
        (501, mostly_clean_text),
    ]
    conflicting_df = samples.documents(spark, rows).withColumn("score", F.lit("old"))
    scores = [
        row.score for row in quality.score_quality(conflicting_df, model).collect()
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-2] < 0.1 and scores[-1] > 0.9


def test_models_trained_without_labels_return_default_predictions(spark):
    docs = samples.documents(spark, ["some words"])
    empty_labels_df = spark.createDataFrame([], "doc_id long, quality int")
    predictions_df = language.identify_language(
        docs, language.train_language_model(docs)
    )
    scored_df = quality.score_quality(
        docs, quality.train_quality_model(docs, empty_labels_df)
    )
    assert_rows_equal(predictions_df[["lang_pred", "score"]], [("und", 0.0)])
    assert_rows_equal(scored_df[["score"]], [(0.5,)])
