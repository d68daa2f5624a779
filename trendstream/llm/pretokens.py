"""Split texts into pre-tokens, which can be encoded independently and therefore cached.

Texts are split where whitespace begins, and between a letter and punctuation. No token in the
supported vocabularies spans such a boundary, so a text's tokens are those of its pre-tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from trendstream.llm import arrays
from trendstream.llm.id_cache import IdCache

# Each distinct pre-token is looked up once per slice, so larger slices save more lookups.
SLICE_BYTES = 1 << 21

_WHITESPACE = b" \n"
_PUNCTUATION = b'.,;:!?"()*#%&$/'

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Appended to a SentencePiece model, this sets `normalizer_spec.add_dummy_prefix` to false.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

_VALIDATION_TEXT = (
    "  It's  a trial,\t of 12 345 \n\n sp\u00e4ces\u00a0 and \u4e2d\u6587 . "
)


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file, serialized with the job so executors need no local copy."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Read a `tokenizers` .json or SentencePiece .model, by default from $TOKENIZER_DIR."""
        directory = directory or os.environ.get("TOKENIZER_DIR")
        if not directory:
            raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
        return cls(name, Path(directory, name).read_bytes())


class CachedEncoder:
    """Encodes texts one pre-token at a time, caching recent results in an `IdCache`.

    `prefix` is prepended to each non-empty text. Raises `ValueError` if pre-tokenization changes
    the tokenizer's output for a validation text, or would split one of its `atomic_tokens`.
    """

    def __init__(
        self,
        encode: Callable[[str], list[int]],
        atomic_tokens: Sequence[str],
        prefix: str = "",
    ) -> None:
        self._prefix = prefix
        self._cache = IdCache(encode)
        pretokens, _ = _split_pretokens(pa.array(atomic_tokens, pa.string()))
        (validation_ids,) = self.encode(pa.array([_VALIDATION_TEXT])).to_pylist()
        if len(pretokens) > len(atomic_tokens) or validation_ids != encode(
            prefix + _VALIDATION_TEXT
        ):
            raise ValueError(
                "this tokenizer is not supported: a word's tokens depend on others"
            )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split `texts` into a flat array of pre-tokens, and return it with each text's offsets."""
        if self._prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self._prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return _split_pretokens(texts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pretokens, text_offsets = self.cut(texts)
        packed_ids, indices = self._look_up(pretokens)
        data, offsets = arrays.flatten_bytes(packed_ids.take(indices))
        return pa.ListArray.from_arrays(offsets[text_offsets] // 4, data.view(np.int32))

    def count(self, pretokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        packed_ids, indices = self._look_up(pretokens)
        return (arrays.row_lengths(packed_ids) // 4)[indices.to_numpy()]

    def _look_up(self, pretokens: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the packed ids of the distinct `pretokens`, and each input's index into them."""
        dict_encoded = pretokens.dictionary_encode()
        return self._cache.packed_ids(dict_encoded.dictionary), dict_encoded.indices


@lru_cache(maxsize=1)
def library_encoder(vocabulary: Vocabulary) -> CachedEncoder:
    """Return a per-process encoder using the vocabulary's library. It adds no special tokens."""
    if vocabulary.name.endswith(".json"):
        return _build_json_encoder(Tokenizer.from_buffer(vocabulary.content))
    model = SentencePieceProcessor(model_proto=vocabulary.content)
    prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""
    pieces = [
        model.id_to_piece(n).replace(_SPACE_MARK, " ")
        for n in range(model.vocab_size())
    ]
    # Disable the dummy prefix, or the model would prepend a space to every pre-token.
    model = SentencePieceProcessor(model_proto=vocabulary.content + _NO_DUMMY_PREFIX)
    return CachedEncoder(model.encode, pieces, prefix)


def _build_json_encoder(tokenizer: Tokenizer) -> CachedEncoder:
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize = tokenizer.model.tokenize
    preserves_words = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and not pre_tokenizer.add_prefix_space
        and not any(_is_plain_word(token) or token == " " for token in added_tokens)
    )

    def encode(text: str) -> list[int]:
        # Fast path: preprocessing takes two thirds of the time and leaves a plain word intact.
        if preserves_words and _is_plain_word(text):
            symbols = text.encode().decode("latin-1").translate(BYTE_SYMBOLS)
            return [token.id for token in tokenize(symbols)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return CachedEncoder(encode, added_tokens)


def _build_byte_symbols() -> str:
    """Map visible bytes to themselves, and the rest to consecutive code points from U+0100."""
    substitutes = map(chr, count(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    )


def _split_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = arrays.flatten_bytes(texts)
    positions = np.flatnonzero(_IS_START_BYTE[data])
    prev_bytes = (
        data.take(positions - 2, mode="clip").astype(np.intp) << 8 | data[positions - 1]
    )
    is_whitespace = data[positions] <= ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        is_whitespace, ~_ENDS_WITH_WHITESPACE[prev_bytes], _ENDS_WITH_LETTER[prev_bytes]
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    pretokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pretokens, np.searchsorted(offsets, text_offsets)


def _build_suffix_lookup(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs (as 16-bit indices) that `characters` can end with."""
    table = np.zeros((256, 256), bool)
    for character in characters:
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table.ravel()


# Skipping a split is always safe. So anything whose trailing bytes match whitespace is treated as
# whitespace, and only characters of up to two bytes, which are unambiguous, are treated as letters.
_IS_START_BYTE = np.isin(np.arange(256), list(_WHITESPACE + _PUNCTUATION))
_ENDS_WITH_WHITESPACE = _build_suffix_lookup(
    [*filter(str.isspace, map(chr, range(0x3001))), _SPACE_MARK]
)
_LETTERS = "".join(c for c in map(chr, range(0x800)) if (c + c.lower()).isalpha())
_ENDS_WITH_LETTER = _build_suffix_lookup(_LETTERS)
_is_plain_word = re.compile(f" ?[{_LETTERS}]+").fullmatch

BYTE_SYMBOLS = _build_byte_symbols()
