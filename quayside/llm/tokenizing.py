"""Batch tokenization using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer pre-tokenizes text with a fixed regex and never merges across those splits.
Texts are therefore split into pieces where that regex is guaranteed to split, and each distinct
piece is encoded once and cached. A plain word needs no further pre-tokenization and goes straight
to the tokenizer's model. This yields the same ids as encoding whole texts, at a fraction of the
cost. Other kinds of tokenizer fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quayside.llm.batches import (
    as_strings,
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
)
from quayside.llm.words import byte_class

_PUNCTUATION = ".,;:!?"
_ASCII_ALPHANUMERIC = byte_class(rb"[0-9A-Za-z]")
# An optional space, then Latin, Greek or Cyrillic letters present in every Unicode version.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ſά-ώЀ-џ]+$"
# Size limit of the per-task piece cache, which is cleared once it exceeds this.
_CACHE_BYTES = 16 << 20
_ENCODE_BATCH_SIZE = 4096


def _safe_punctuation(config: dict) -> str | None:
    """Return the punctuation that is safe to split before, or None if texts can't be pre-split."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    reserved_chars = "".join(token["content"] for token in added_tokens)
    can_split = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(token["content"].isalpha() for token in added_tokens)
        and not any(character.isspace() for character in reserved_chars)
    )
    return (
        "".join(mark for mark in _PUNCTUATION if mark not in reserved_chars)
        if can_split
        else None
    )


def _find_split_points(data: np.ndarray, punctuation: str) -> np.ndarray:
    """Return a mask of the bytes that the byte-level regex splits before in any wider context."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    second_last = padded[1:-2]
    third_last = padded[:-3]
    # In UTF-8, non-ASCII whitespace is C2 plus one byte, or E1 to E3 plus two bytes.
    after_non_space = (
        (padded[2:-1] > 0x20)
        & (second_last != 0xC2)
        & (third_last - np.uint8(0xE1) > 2)
    )
    is_alphanumeric = np.frombuffer(
        padded.tobytes().translate(_ASCII_ALPHANUMERIC), bool
    )
    punctuation_table = bytes(chr(value) in punctuation for value in range(256))

    is_line_end = after_non_space & (data == ord("\n"))
    is_split = is_line_end | after_non_space & (data == ord(" "))
    is_split |= is_alphanumeric[2:-1] & np.frombuffer(
        data.tobytes().translate(punctuation_table), bool
    )
    is_split[1:] |= is_line_end[:-1] & is_alphanumeric[4:]
    return is_split


def _to_byte_level_strings(words: pa.Array) -> list[str]:
    """Convert words to the byte-level alphabet, which has one printable character per byte."""
    alphabet = np.sort([ord(character) for character in ByteLevel.alphabet()])
    byte_to_char = np.arange(256, dtype="<u2")
    byte_to_char[~np.isin(byte_to_char, alphabet)] = alphabet[alphabet > 255]
    data, offsets = flatten_bytes(words)
    return (
        np.insert(byte_to_char[data], offsets[1:], ord(" "))
        .tobytes()
        .decode("utf-16-le")
        .split()
    )


def load_tokenizer(path: str | Path) -> tuple[Tokenizer, str | None]:
    """Return a tokenizer with truncation and padding disabled, and its safe split punctuation."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, _safe_punctuation(json.loads(tokenizer.to_str()))


class BatchEncoder:
    """Encodes batches of texts using the tokenizer and punctuation from :func:`load_tokenizer`.

    No special tokens are added. Special token strings in a text are encoded as their ids (the
    library's default) unless ``special_as_text`` is set.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        punctuation: str | None,
        special_as_text: bool = False,
    ) -> None:
        # Spark gives each task one core, but the library would start a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.encode_special_tokens = special_as_text
        self._tokenizer = tokenizer
        self._punctuation = punctuation
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        if self._punctuation is None:
            ids = self._encode_each(texts)
            piece_offsets = np.arange(len(texts) + 1)
        else:
            data, text_offsets = flatten_bytes(texts)
            is_split = np.append(_find_split_points(data, self._punctuation), True)
            is_split[text_offsets] = True
            split_points = np.flatnonzero(is_split)
            ids = self._encode_pieces(binary_array(data, split_points))
            piece_offsets = np.searchsorted(split_points, text_offsets)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[piece_offsets],
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids = self._encode_each(self._pieces)

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        ids = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            strings = as_strings(texts.slice(start, _ENCODE_BATCH_SIZE))
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return pa.array(ids, pa.large_list(pa.uint32()))

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in _to_byte_level_strings(words):
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))

    def _encode_new(self, pieces: pa.Array) -> pa.LargeListArray:
        matches = pc.match_substring_regex(pieces.view(pa.large_string()), _PLAIN_WORD)
        is_word = matches.to_numpy(zero_copy_only=False)
        ids = self._encode_each(pieces.filter(~is_word)), self._encode_words(
            pieces.filter(is_word)
        )
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        if self._pieces.nbytes > _CACHE_BYTES:
            self._forget()
        dict_encoded = pieces.dictionary_encode()
        # Look up the cached pieces in the batch's dictionary, which makes the smaller hash table.
        dict_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_hits = np.flatnonzero(dict_indices >= 0)
        cache_indices[dict_indices[cache_hits]] = cache_hits

        new_pieces = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        batch_starts = range(0, len(new_pieces), _ENCODE_BATCH_SIZE)
        ids = (
            self._encode_new(new_pieces.slice(start, _ENCODE_BATCH_SIZE))
            for start in batch_starts
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays([self._ids, *ids])
        return self._ids.take(cache_indices).take(dict_encoded.indices)
