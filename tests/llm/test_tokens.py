"""Test token counts, byte-pair encoding and token files against the reference tokenizers."""

import hashlib
import json
import os
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, physical_plan
from tests.llm import samples
from trendstream.llm import addressable_codes, bpe, queries, token_files
from trendstream.llm.id_cache import IdCache
from trendstream.llm.pretokens import Vocabulary, library_encoder
from trendstream.llm.queries import (
    BYTE_VOCABULARY,
    COUNTING_VOCABULARY,
    WORD_VOCABULARY,
)
from trendstream.llm.token_counts import TokenCountTable, count_tokens
from trendstream.session import session_settings

VOCABULARIES = [BYTE_VOCABULARY, WORD_VOCABULARY, COUNTING_VOCABULARY]
FRAGMENTS = [*" \n\t\r.,'!<|>/1aAsé中\u0301\u00a0▁İ", "the", "'ll", "<|endoftext|>"]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4
)


@cache
def library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return (
        Tokenizer.from_file(path)
        if name.endswith(".json")
        else SentencePieceProcessor(path)
    )


@cache
def codec(name):
    return bpe.Codec(Vocabulary.read(name))


def reference_encode(name, text):
    if name.endswith(".json"):
        return library(name).encode(text or "", add_special_tokens=False).ids
    return library(name).encode(text or "")


def reference_decode(name, ids):
    return library(name).decode(ids, skip_special_tokens=False)


def sample_rows(data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize("name", VOCABULARIES)
@given(texts=edge_case_texts)
@settings(deadline=None, max_examples=300)
def test_pretokenization_preserves_token_ids(name, texts):
    ids = library_encoder(Vocabulary.read(name)).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_encode(name, text) for text in texts]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_pretokenization_preserves_token_ids_across_code_points(name):
    texts = [f"a{c}. {c}  b{c}\n\nc" for c in map(chr, range(0x3100))]
    ids = library_encoder(Vocabulary.read(name)).encode(pa.array(texts))
    assert ids.to_pylist() == [reference_encode(name, text) for text in texts]


def test_rejects_tokenizer_with_multiword_token():
    config = json.loads(Vocabulary.read(BYTE_VOCABULARY).content)
    config["added_tokens"][0]["content"] = "end of text"
    with pytest.raises(ValueError, match="not supported"):
        library_encoder(Vocabulary("phrases.json", json.dumps(config).encode()))


@given(
    lookups=st.lists(
        st.lists(st.text("aé\x00", max_size=3) | st.text(min_size=30), unique=True)
    ),
    capacity=st.sampled_from([1, 100, 10_000]),
)
@settings(deadline=None)
def test_cache_matches_encoder_and_respects_capacity(lookups, capacity):
    id_cache = IdCache(lambda text: list(map(ord, text)), capacity)
    for pretokens in lookups:
        packed = id_cache.packed_ids(pa.array(pretokens, pa.string()))
        assert [ids.decode("utf-32-le") for ids in packed.to_pylist()] == pretokens
        assert id_cache.nbytes <= capacity


def test_cache_encodes_short_pretokens_only_once():
    encoder_calls, long_pretoken = [], "long" * 20
    id_cache = IdCache(lambda text: encoder_calls.append(text) or [len(text)])
    for pretokens in (
        ["a", "bb", long_pretoken],
        [long_pretoken, "ccc", "a"],
        ["ccc", "bb"],
    ):
        id_cache.packed_ids(pa.array(pretokens))
    assert encoder_calls == ["a", "bb", long_pretoken, long_pretoken, "ccc"]


def test_token_count_table_has_no_false_positives():
    stored_keys = ["a", "a\x00", "12345678", "123456789012345", "1234567890123456"]
    table = TokenCountTable(pa.array(stored_keys), np.array([1, 2, 3, 4, 5]), bits=12)
    lookup_keys = [
        *stored_keys,
        "a\x00\x00",
        "123456789012346",
        "123456789012345678",
        "\x00",
    ]
    assert table.get(pa.array(lookup_keys)).tolist() == [1, 2, 3, 4, -1, -1, -1, -1, -1]


@pytest.mark.parametrize(
    "name, bits", [(COUNTING_VOCABULARY, 18), (BYTE_VOCABULARY, 3)]
)
def test_token_counts_on_edge_case_rows(spark, name, bits):
    rows = samples.edge_case_rows()
    conflicting_df = samples.documents(spark, rows).withColumn("n_tokens", F.lit("old"))
    counts_df = count_tokens(
        conflicting_df, Vocabulary.read(name), table_bits=bits, sample_documents=9
    )
    assert "Exchange" not in physical_plan(counts_df)
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens"),
        [
            (n, len((text or "").encode()), len(reference_encode(name, text)))
            for n, text in rows
        ],
    )


def test_token_counts_on_sample_data(spark, data_root):
    expected_counts = [
        (doc_id, len(text.encode()), len(reference_encode(COUNTING_VOCABULARY, text)))
        for doc_id, text in sample_rows(data_root)
    ]
    result_df = queries.token_counts(spark, str(data_root / "sf0.001"))
    assert_rows_equal(result_df, [(*row, row[2] > 4096) for row in expected_counts])


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@given(texts=edge_case_texts)
@settings(deadline=None, max_examples=300)
def test_bpe_encode_matches_reference(name, texts):
    ids = codec(name).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_encode(name, text) for text in texts]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@given(
    id_lists=st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 51_000)), max_size=3
    )
)
@settings(deadline=None)
def test_bpe_decode_matches_reference(name, id_lists):
    texts = codec(name).decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert texts.to_pylist() == [reference_decode(name, ids) for ids in id_lists]


@given(
    word=st.text("ab", min_size=1, max_size=40),
    pairs=st.lists(
        st.tuples(*[st.text("ab$", min_size=1, max_size=2)] * 2), unique=True
    ),
)
def test_scanning_and_heap_agree_for_any_merge_order(word, pairs):
    merges = {pair: rank for rank, pair in enumerate(pairs)}
    assert bpe.merge_by_scanning(word, "$", merges) == bpe.merge_by_heap(
        word, "$", merges
    )


def test_byte_level_round_trip_preserves_edge_case_rows(spark):
    rows = samples.edge_case_rows()
    vocabulary = Vocabulary.read(BYTE_VOCABULARY)
    conflicting_df = samples.documents(spark, rows).withColumn(
        "token_ids", F.lit("old")
    )
    decoded_df = bpe.decode(bpe.encode(conflicting_df, vocabulary), vocabulary)
    assert_rows_equal(
        decoded_df.select("doc_id", "decoded"), [(n, text or "") for n, text in rows]
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**9, 65],)], "token_ids array<long>"
    )
    assert_rows_equal(
        bpe.decode(ids_df, Vocabulary.read(BYTE_VOCABULARY))[["decoded"]],
        [("",), ("ab",)],
    )


def test_round_trip_digests_on_sample_data(spark, data_root):
    def compute_digests(ids):
        texts = " ".join(map(str, ids)), reference_decode(WORD_VOCABULARY, ids)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    assert_rows_equal(
        queries.bpe_round_trip(spark, str(data_root / "sf0.001")),
        [
            (n, *compute_digests(reference_encode(WORD_VOCABULARY, text)))
            for n, text in sample_rows(data_root)
        ],
    )


@pytest.mark.parametrize("count", [0, 1, 2, 511, 512, 513, 3000])
def test_addressable_codes_support_random_access(count):
    rng = np.random.default_rng(count)
    numbers = rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)
    reader = addressable_codes.CodeReader(
        pa.BufferReader(b"?" + addressable_codes.encode(numbers)), 1
    )
    assert list(reader) == reader.read(0, count).tolist() == numbers.tolist()
    start, size = count // 3, count // 2
    assert reader.read(start, size).tolist() == numbers[start : start + size].tolist()


def test_point_lookup_reads_few_bytes_from_large_file():
    content = addressable_codes.encode(np.arange(1_000_000) % 5000)
    read_sizes = []

    class CountingFile:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return content[offset : offset + size]

    assert addressable_codes.CodeReader(CountingFile())[999_999] == 4999
    assert sum(read_sizes) < 200
    assert len(content) < 2 * 1_000_000


def test_token_files_store_edge_case_rows_in_doc_id_order(spark, tmp_path):
    rows = samples.edge_case_rows()
    path = str(tmp_path / "my tokens")
    documents_df = samples.documents(spark, rows)
    vocabulary = Vocabulary.read(BYTE_VOCABULARY)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write_token_files(
            documents_df, vocabulary, path, end_id=70_000, segment_bytes=900
        )
    assert len(list(Path(path, "data").iterdir())) > 1
    # Simulate a partial file left by a lost executor.
    Path(path, "data", "part-000000-lost.dac").write_bytes(b"half written")

    stored = sorted(
        token_files.read_token_files(spark, path).collect(), key=lambda row: row.start
    )
    id_lists = [np.frombuffer(row.ids, "<u4").tolist() for row in stored]
    expected = [
        (n, [*reference_encode(BYTE_VOCABULARY, text), 70_000]) for n, text in rows
    ]
    doc_ids = [row.doc_id for row in stored]
    assert sorted(zip(doc_ids, id_lists), key=repr) == sorted(expected, key=repr)
    assert doc_ids == sorted(doc_ids, key=lambda n: (n is None, n or 0))
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored])[:-1],
    ]

    token_stream = sum(id_lists, [])
    valid_positions = [*range(0, len(token_stream), 37), len(token_stream) - 1]
    lookup_df = spark.createDataFrame(
        [(n,) for n in [*valid_positions, 0, -1, len(token_stream), None]], ["position"]
    )
    assert_rows_equal(
        token_files.read_tokens_at(lookup_df, path),
        [(n, token_stream[n]) for n in set(valid_positions)],
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(documents_df, vocabulary, path, end_id=0)


def test_token_file_checksums_on_sample_data(spark, data_root):
    expected, start = [], 0
    for doc_id, text in sample_rows(data_root):
        ids = np.array([*reference_encode(BYTE_VOCABULARY, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(
        queries.token_file_checksums(spark, str(data_root / "sf0.001")), expected
    )
