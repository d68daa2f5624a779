"""Quality scoring with a byte-level convolutional network trained on human-labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.llm.convnet import (
    ByteNet,
    NetworkConfig,
    mean_pool_by_document,
    softmax,
)
from trendstream.llm.corpus import bounded_sample, uniform, sanitized_text
from trendstream.llm.workers import with_arrow_udf_columns

# Chunks overlap by more than the widest filter, so no pattern is lost at a chunk boundary.
QUALITY_MODEL_CONFIG = NetworkConfig(
    window=128, overlap=8, widths=(1, 2, 4), training_windows=3, steps=400
)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = 8000,
    design: NetworkConfig = QUALITY_MODEL_CONFIG,
) -> ByteNet:
    """Train a text classifier for `quality` (0 or 1) on at most `sample_documents` random `labels`.

    `doc_id` is used only for sampling and as the join key. Null or unmatched labels are ignored;
    with no training data, every text scores 0.5. Duplicate ids keep the lowest label and a single
    text. Training is deterministic for the same input rows.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
    )
    sampled_labels = bounded_sample(
        valid_labels.withColumn("lot", uniform("doc_id")), sample_documents
    )
    training_data = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min(design.excerpts(F.col("text"))).alias("excerpts"))
        .toArrow()
        .sort_by("doc_id")
    )
    model = ByteNet(design, classes=2)
    return model.fit(
        training_data["excerpts"].combine_chunks(), training_data["quality"].to_numpy()
    )


def score_quality(documents: DataFrame, model: ByteNet) -> DataFrame:
    """Add `score`, the probability that a row's quality is 1, based only on its full `text`.

    The text is split into overlapping chunks whose logits are averaged. Null text is treated as
    empty, and empty text as one chunk of padding. Rows are scored independently, without a shuffle;
    empty input gives empty output. Other columns pass through, unless one is named `score`.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        chunks, chunk_counts = model.windows(texts)
        return [
            softmax(mean_pool_by_document(model.logits(chunks), chunk_counts))[:, 1]
        ]

    return with_arrow_udf_columns(
        documents, score_batch, [sanitized_text()], "score double"
    )
