"""Test the corpus pipeline end to end, and every report on empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import samples
from trendstream.llm import queries
from trendstream.operators.reuse import materialize

REPORTS = [
    queries.near_duplicate_groups,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.deduplicated_lines,
    queries.language_predictions,
    queries.repetition_verdicts,
    queries.quality_scores,
    queries.nearest_neighbours,
    queries.source_mix,
    queries.token_file_checksums,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    schemas = {
        "documents": samples.SCHEMA,
        "labels": "doc_id long, quality int, toxic int",
        "embeddings": "vec_id long, embedding array<float>",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_empty_tables_produce_empty_results(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


def test_stage_outputs_propagate_downstream(spark):
    clean_rows = [
        (1000 + n, samples.prose(80, n, lang), lang, f"source {n % 2}")
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    injected_rows = [
        (2000, "12345 678", "aa", "source 0"),
        (2001, clean_rows[0][1], "aa", "source 0"),
        (2002, f"{samples.prose(60, 'own')}\n{clean_rows[2][1]}", "aa", "source 0"),
        (2003, clean_rows[4][1].replace(" ", "  ", 1), "aa", "source 0"),
    ]
    input_df = samples.documents(
        spark, clean_rows + injected_rows + samples.edge_case_rows()
    )
    docs = input_df.withColumns({"score": F.lit(0), "key": F.lit(0)})
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"), name)
        stage_outputs[name] = docs.collect()
        assert name == "bpe_encoding" or docs.dtypes == input_df.dtypes

    def get_doc_ids(stage_name):
        return sorted(
            row.doc_id for row in stage_outputs[stage_name] if (row.doc_id or 0) >= 1000
        )

    clean_ids = [row[0] for row in clean_rows]
    assert get_doc_ids("language_id") == [*clean_ids, 2001, 2002, 2003]
    assert get_doc_ids("line_dedup") == [*clean_ids, 2002, 2003]
    assert get_doc_ids("simhash_near_dedup") == [*clean_ids, 2002]
    (shortened,) = (
        row for row in stage_outputs["simhash_near_dedup"] if row.doc_id == 2002
    )
    assert shortened.text == samples.prose(60, "own") and shortened.n_chars == len(
        shortened.text
    )
    assert len(get_doc_ids("mix_sources")) > len(get_doc_ids("simhash_near_dedup"))
    assert get_doc_ids("bpe_encoding") == get_doc_ids("mix_sources")
    assert all(
        row.n_tokens == len(row.token_ids) > 0 for row in stage_outputs["bpe_encoding"]
    )
