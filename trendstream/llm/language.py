"""Language identification with a byte-level CNN trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.llm.convnet import (
    ByteNet,
    NetworkConfig,
    mean_pool_by_document,
    softmax,
)
from trendstream.llm.corpus import uniform, sanitized_text
from trendstream.llm.workers import arrow_udf_column, with_arrow_udf_columns

UNDETERMINED = "und"
LANGUAGE_MODEL_CONFIG = NetworkConfig(window=128, widths=(2, 3, 4), training_windows=2)

# A window counts as recognized if its top language has at least this probability.
CONFIDENCE_THRESHOLD = 0.9

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, recognized double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: tuple[str, ...]
    network: ByteNet

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's top language, mean probability and fraction of recognized windows."""
        if not self.languages:
            return (
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        windows, counts = self.network.windows(texts)
        window_probs = softmax(self.network.logits(windows))
        doc_probs = mean_pool_by_document(window_probs, counts)
        recognized = mean_pool_by_document(
            window_probs.max(axis=1, keepdims=True) >= CONFIDENCE_THRESHOLD, counts
        )[:, 0]
        predictions = pa.array(self.languages).take(doc_probs.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        scores = np.where(has_letter, doc_probs.max(axis=1).clip(0, 1), 0.0)
        recognized = np.where(has_letter, recognized, 0.0)
        return pc.if_else(has_letter, predictions, UNDETERMINED), scores, recognized


def train_language_model(
    documents: DataFrame,
    *,
    sample_documents: int = 16_000,
    design: NetworkConfig = LANGUAGE_MODEL_CONFIG,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `sample_documents` randomly sampled documents.

    The sample is stratified with an equal quota per language, so rare languages are represented.
    Documents with a null `lang` or no letters are skipped. `doc_id` is used only for sampling, and
    training is deterministic for a given set of rows.
    """
    labelled = documents.filter(F.col("lang").isNotNull())
    counts = dict(labelled.groupBy("lang").count().take(sample_documents + 1))
    if len(counts) > sample_documents:
        raise ValueError(
            f"a sample of {sample_documents} documents cannot hold every language"
        )
    if not counts:
        return LanguageModel((), ByteNet(design, 0))

    # The sampling key approximates a document's rank in a random ordering of its language.
    lang_count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    sample_key = (uniform("doc_id", "text") * lang_count).alias("lot")
    sample = (
        labelled.select("lang", "text", sample_key)
        .filter(
            (F.col("lot") < sample_documents / len(counts))
            & F.col("text").rlike(_LETTER_PATTERN)
        )
        .select("lot", "lang", design.excerpts(F.col("text")).alias("excerpts"))
        .orderBy("lot", "lang")
        .limit(sample_documents)
        .toArrow()
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteNet(design, len(languages)).fit(
        sample["excerpts"].combine_chunks(), labels
    )
    return LanguageModel(tuple(languages), network)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, based only on each row's full `text`.

    Also adds `recognized`, the fraction of the text confidently assigned to any trained language.
    It distinguishes multilingual text from text in no known language, as both have a low score.

    Null texts and texts without letters get `und` and 0 for both values, as do all texts if the
    model had no training data. Rows are scored independently, without a shuffle; empty input gives
    empty output. Ties go to the first language in code point order. Existing columns with these
    three names are replaced; other columns pass through.
    """
    return with_arrow_udf_columns(
        documents, model.predict, [sanitized_text()], _PREDICTION_SCHEMA
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_recognized: float = 0.5,
) -> DataFrame:
    """Keep rows, unchanged, where `identify_language` finds a language with at least `min_score`.

    Multilingual text with no dominant language is kept if it reaches `min_recognized`.
    """
    prediction = arrow_udf_column(
        documents.sparkSession, model.predict, [sanitized_text()], _PREDICTION_SCHEMA
    )
    is_confident = (prediction["score"] >= min_score) | (
        prediction["recognized"] >= min_recognized
    )
    return documents.filter((prediction["lang_pred"] != UNDETERMINED) & is_confident)
