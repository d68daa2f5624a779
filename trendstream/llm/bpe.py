"""Byte-pair encoding (BPE) and decoding of whole documents, without a shuffle.

Normalization and pre-tokenization follow the vocabulary file's configuration. BPE merging and
decoding are implemented here and match the output of the `tokenizers` library.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendstream.llm import arrays
from trendstream.llm.corpus import sanitized_text
from trendstream.llm.pretokens import (
    BYTE_SYMBOLS,
    SLICE_BYTES,
    CachedEncoder,
    Vocabulary,
)
from trendstream.llm.workers import with_arrow_udf_columns

MergeRanks = Mapping[tuple[str, str], int]

# Scanning is quadratic in word length, so words longer than this many bytes use a heap.
MAX_SCANNED_WORD_LENGTH = 128

_NO_MERGE = sys.maxsize
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full `text` into `token_ids`. Null or empty text yields no tokens.

    Special tokens are not added, but any that appear in the text are mapped to their IDs. Each row
    is encoded independently, including duplicates, and an empty DataFrame stays empty. Other
    columns pass through. An existing column with an output column's name is overwritten, as it is
    in `decode` and `round_trip`.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_get_codec(vocabulary).encode(texts)]

    return with_arrow_udf_columns(
        documents_df,
        encode_batch,
        [sanitized_text()],
        "token_ids array<int>",
        SLICE_BYTES,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` column, including special tokens.

    Null and unknown IDs are skipped, and a null list decodes to an empty string. If the vocabulary
    has no decoder, the raw tokens are joined with spaces.
    """

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [_get_codec(vocabulary).decode(ids)]

    return with_arrow_udf_columns(
        encoded_df, decode_batch, [F.coalesce("token_ids", F.array())], "decoded string"
    )


def round_trip(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single pass, using half as many Python workers as separate calls."""

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = _get_codec(vocabulary).encode(texts)
        return [ids, _get_codec(vocabulary).decode(ids)]

    schema = "token_ids array<int>, decoded string"
    return with_arrow_udf_columns(
        documents_df, round_trip_batch, [sanitized_text()], schema, SLICE_BYTES
    )


def merge_by_scanning(word: str, ending: str, merges: MergeRanks) -> list[str]:
    """Apply BPE merges to `word`, with the end-of-word suffix `ending` on its last symbol.

    `offsets` holds the token boundaries, and `ranks[i]` is the merge rank of tokens i and i + 1.
    The pair with the lowest rank is merged first, with ties going to the leftmost pair.
    """
    text, get_rank = word + ending, merges.get
    offsets = [*range(len(word)), len(text)]
    ranks = [
        get_rank(pair, _NO_MERGE) for pair in pairwise([*word[:-1], word[-1] + ending])
    ]
    while ranks and (min_rank := min(ranks)) != _NO_MERGE:
        index = ranks.index(min_rank)
        del offsets[index + 1], ranks[index]
        start, stop = offsets[index], offsets[index + 1]
        merged = text[start:stop]
        if index > 0:
            ranks[index - 1] = get_rank(
                (text[offsets[index - 1] : start], merged), _NO_MERGE
            )
        if index < len(ranks):
            ranks[index] = get_rank(
                (merged, text[stop : offsets[index + 2]]), _NO_MERGE
            )
    return [text[start:stop] for start, stop in pairwise(offsets)]


def merge_by_heap(word: str, ending: str, merges: MergeRanks) -> list[str]:
    """Return the same tokens as `merge_by_scanning` in O(n log n) time using a min-heap."""
    # Empty strings act as boundary sentinels and as tombstones after merges; they match no merge.
    tokens = ["", *word[:-1], word[-1] + ending, ""]
    prev_index = list(range(-1, len(tokens) - 1))
    next_index = list(range(1, len(tokens) + 1))
    heap = [
        (merges[pair], index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]
    heapq.heapify(heap)
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        if merges.get((tokens[left], tokens[right])) != rank:
            continue
        tokens[left], tokens[right] = tokens[left] + tokens[right], ""
        next_index[left], prev_index[next_index[right]] = next_index[right], left
        for index in (prev_index[left], left):
            if (pair := (tokens[index], tokens[next_index[index]])) in merges:
                heapq.heappush(heap, (merges[pair], index))
    return [token for token in tokens if token]


class Codec:
    """Byte-level BPE encoder and decoder built from a `tokenizers` JSON file."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        config = json.loads(vocabulary.content)
        _check_supported(config)
        model = config["model"]
        added_token_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(added_token_ids, key=len, reverse=True))
        self._added_tokens = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._ids = model["vocab"] | added_token_ids
        self._ending = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {tuple(pair): rank for rank, pair in enumerate(pairs)}

        preprocessing_config = config | {"model": model | {"vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps(preprocessing_config))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._encoder = CachedEncoder(self._encode_text, list(added_token_ids))

        self._decodes_bytes = config["decoder"] is not None
        id_to_token = {token_id: token for token, token_id in self._ids.items()}
        to_bytes = _token_bytes if self._decodes_bytes else str.encode
        id_to_bytes = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 1)
        ]
        self._spellings = pa.array(id_to_bytes, pa.binary())
        self._is_id = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (
            (ids >= 0) & (ids < len(self._is_id)) & self._is_id.take(ids, mode="clip")
        )
        offsets = arrays.sizes_to_offsets(is_known)[
            arrays.sizes_to_offsets(arrays.row_lengths(id_lists))
        ]
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids[is_known]))
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_text(self, text: str) -> list[int]:
        tokens = []
        for index, segment in enumerate(self._added_tokens.split(text)):
            if index % 2:
                tokens.append(segment)
                continue
            for word, _ in self._split(self._normalize(segment)):
                merge = (
                    merge_by_scanning
                    if len(word) <= MAX_SCANNED_WORD_LENGTH
                    else merge_by_heap
                )
                tokens += merge(word, self._ending, self._merges)
        return [self._ids[token] for token in tokens]


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> Codec:
    """Return the per-process codec, so its encoding cache is reused across tasks."""
    return Codec(vocabulary)


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or (decoder and decoder["type"] != "ByteLevel")
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def _token_bytes(token: str) -> bytes:
    if all(symbol in _SYMBOL_TO_BYTE for symbol in token):
        return bytes(_SYMBOL_TO_BYTE[symbol] for symbol in token)
    return token.encode()
