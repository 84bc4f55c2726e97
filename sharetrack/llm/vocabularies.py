"""Wrappers for public tokeniser vocabularies that encode each distinct word in a slice only once.

A vocabulary is identified by its file path, which must exist on every executor. Bare file names
are resolved against the directory in the TOKENIZER_DIR environment variable.
"""

import base64
import json
import os
from collections.abc import Mapping, Sequence
from functools import cache, cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from sharetrack.llm.workers import lengths_to_offsets, concat_ranges

# Pre-tokenisation regex that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Delimiter for encoding many chunks in one call. No chunk contains it, as texts split before " ]".
_SEPARATOR = "[ ]"

# Possible first bytes of a UTF-8 whitespace character.
_WHITE_SPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

# Longer whitespace runs could overflow the stack in tiktoken's regex engine.
_MAX_CHUNK_BYTES = 1 << 16


def vocabulary_path(file: str) -> str:
    """Return the path to a vocabulary, resolving bare file names against TOKENIZER_DIR."""
    return (
        file
        if os.path.dirname(file)
        else os.path.join(os.environ["TOKENIZER_DIR"], file)
    )


class EncodedBatch(NamedTuple):
    """Flattened token ids for a batch of texts, with the offsets that delimit each text."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, id_lists: Sequence[Sequence[int]]) -> Self:
        """Build a batch from one list of token ids per text."""
        lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        return cls(
            np.fromiter(chain.from_iterable(id_lists), np.uint32),
            lengths_to_offsets(lengths),
        )

    def take(self, indices: np.ndarray) -> Self:
        """Select the encoded texts at `indices`, which may contain duplicates."""
        lengths = np.diff(self.bounds)[indices]
        return EncodedBatch(
            self.ids[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )


class ByteVocabulary:
    """A byte-level BPE vocabulary. Fallback tokens are those containing a partial character."""

    def __init__(self, ranks: Mapping[bytes, int], special_tokens: Mapping[str, int]):
        self._separator_id = max(chain(ranks.values(), special_tokens.values())) + 1
        self._encoding = tiktoken.Encoding(
            "byte level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={**special_tokens, _SEPARATOR: self._separator_id},
        )
        self.is_fallback = np.zeros(self._separator_id, bool)
        for token, rank in ranks.items():
            self.is_fallback[rank] = token.decode(errors="ignore").encode() != token

    def encode_chunks(self, chunks: pa.Array, lead: str = "") -> EncodedBatch:
        """Encode each chunk independently, prefixed with `lead`."""
        if not len(chunks):
            return EncodedBatch.from_lists([])
        chunk_list = pa.ListArray.from_arrays(
            [0, len(chunks)], chunks.cast(pa.string())
        )
        joined = (
            lead + pc.binary_join(chunk_list, _SEPARATOR + lead)[0].as_py() + _SEPARATOR
        )
        ids = self._encoding.encode_to_numpy(joined, allowed_special="all")
        is_separator = ids == self._separator_id
        ends = np.flatnonzero(is_separator) - np.arange(len(chunks))
        return EncodedBatch(ids[~is_separator], np.concatenate([[0], ends]))

    def encode_words(self, words: pa.Array) -> EncodedBatch:
        """Encode each word with a leading space. Very long whitespace runs may be collapsed."""
        if pc.any(pc.greater(pc.binary_length(words), _MAX_CHUNK_BYTES)).as_py():
            words = pc.replace_substring_regex(
                words, r"([\pZ\x85])[\pZ\x85]{999,}", r"\1"
            )
        return self.encode_chunks(words, lead=" ")


class PieceVocabulary:
    """A SentencePiece vocabulary. Fallback tokens are single bytes and the unknown token."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(len(self._model)))
        self.is_fallback = np.logical_or(
            self._model.is_byte(ids), self._model.is_unknown(ids)
        )

    def encode_words(self, words: pa.Array) -> EncodedBatch:
        """Encode each word as if preceded by a space."""
        return EncodedBatch.from_lists(
            self._model.encode(words.to_numpy(False).tolist(), num_threads=1)
        )


@cache
def word_vocabulary(path: str) -> ByteVocabulary | PieceVocabulary:
    """Load a `.tiktoken` rank file or a SentencePiece model, cached per process."""
    if not path.endswith(".tiktoken"):
        return PieceVocabulary(path)
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return ByteVocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, {}
    )


class TextTokeniser:
    """Encodes full texts using a `tokenizers` JSON file, without adding special tokens.

    Standard byte-level BPE never merges a word with the following space, so texts are split before
    each word and only the distinct chunks are encoded, using tiktoken with the file's merge ranks.
    This gives the same ids about nine times faster. Other configurations use `tokenizers` directly.
    """

    def __init__(self, path: str):
        self._path = path
        config = json.loads(Path(path).read_text("utf-8"))
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        is_standard_bpe = _is_standard_byte_bpe(config)
        self._merger = (
            ByteVocabulary(_build_merge_ranks(config, special_tokens), special_tokens)
            if is_standard_bpe
            else None
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [*_WHITE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
        ] = False

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)

    def _encode_whole(self, texts: pa.Array) -> EncodedBatch:
        encode = self._tokenizer.encode
        return EncodedBatch.from_lists(
            [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode texts as token ids. Texts must be non-null."""
        if self._merger is None:
            return self._encode_whole(texts)
        text_bytes = np.frombuffer(
            b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8
        )
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        space_indices = np.flatnonzero(text_bytes[:-1] == ord(" "))
        is_boundary[space_indices] = self._opens_word[text_bytes[space_indices + 1]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        if np.diff(chunk_offsets).max(initial=0) > _MAX_CHUNK_BYTES:
            return self._encode_whole(texts)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(text_bytes)]
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(chunk_offsets) - 1, buffers
        )
        dict_array = chunks.dictionary_encode()
        ids, token_offsets = self._merger.encode_chunks(dict_array.dictionary).take(
            dict_array.indices.to_numpy()
        )
        return EncodedBatch(
            ids, token_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )


@cache
def text_tokeniser(path: str) -> TextTokeniser:
    """Load a `tokenizers` JSON file, cached per process."""
    return TextTokeniser(path)


def _is_standard_byte_bpe(config: dict) -> bool:
    """Check for byte-level BPE with the default split, no extra options and merges in id order."""
    model = config["model"]
    pre_tokeniser = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokeniser.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    unsupported_options = [
        pre_tokeniser["add_prefix_space"],
        not pre_tokeniser.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        ),
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == sorted(merged_ids)


def _build_merge_ranks(
    config: dict, special_tokens: Mapping[str, int]
) -> dict[bytes, int]:
    """Map token bytes to ranks. The file stores non-printable bytes as code points from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 256)
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special_tokens
    }
