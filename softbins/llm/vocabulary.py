"""Loading and pre-tokenization for byte-level BPE vocabularies in the ``tokenizers`` format."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from softbins.llm.tasks import list_array

DEFAULT_FILE = "word_bpe_49k.json"
# Pre-tokenization chunk size. Larger chunks save lookups, but need 15 times their size in memory.
TEXT_CHUNK_BYTES = 2**21

# Pipeline settings for vocabularies with an end-of-word suffix, which lowercase text and drop whitespace.
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_WORD_PATTERN = _CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Fast path: for printable ASCII and these Latin letters, those steps reduce to lowercasing and the regex split.
_PLAIN_PIECE = "^[!-~À-ÖØ-öø-įı-ž]+$"

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = {byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 64


class PretokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Each text is a list of piece indices, and each piece a list of word indices."""

    distinct: pa.BinaryArray
    of_pieces: pa.ListArray
    of_texts: pa.ListArray

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        piece_counts = np.bincount(self.of_texts.values.to_numpy())
        weights = np.repeat(piece_counts, self.of_pieces.value_lengths().to_numpy())
        return np.bincount(self.of_pieces.values.to_numpy(), weights).astype(np.int64)

    def join(self, values: pa.BinaryArray) -> pa.BinaryArray:
        """Given one binary value per distinct word, concatenate the values for each text in word order."""
        for index_lists in (self.of_pieces, self.of_texts):
            values = pc.binary_join(
                pa.ListArray.from_arrays(
                    index_lists.offsets, values.take(index_lists.values)
                ),
                b"",
            )
        return values


class Vocabulary:
    """A parsed tokenizer file. *Words* are UTF-8 pre-tokens (the input to BPE merges) and special tokens."""

    def __init__(self, content: bytes) -> None:
        spec = json.loads(content)
        steps = [
            *_pipeline_steps(spec["normalizer"], "normalizers"),
            *_pipeline_steps(spec["pre_tokenizer"], "pretokenizers"),
        ]
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if (
            model["type"] != "BPE"
            or [step["type"] for step in steps[-1:]] != ["ByteLevel"]
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
        ):
            raise ValueError(
                "only byte-level BPE vocabularies with literal special tokens are supported"
            )
        self.tokenizer = Tokenizer.from_buffer(content)
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.decoder: str | None = (spec["decoder"] or {}).get("type")
        self.special_ids = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or r'\b\B'})"
        )
        self._drops_spaces = steps == _WORD_END_STEPS

    def words(self, texts: pa.StringArray) -> PretokenizedTexts:
        """Pre-tokenize texts. Where it is safe, split on whitespace first and process each distinct piece once."""
        if not self._drops_spaces:
            text_indices = np.arange(len(texts))
            return PretokenizedTexts(
                *_dictionary_encode(self._split(texts)),
                list_array(text_indices, np.ones_like(text_indices)),
            )
        pieces, piece_indices = _dictionary_encode(pc.ascii_split_whitespace(texts))
        use_fast_path = pc.and_not(
            pc.match_substring_regex(pieces, _PLAIN_PIECE),
            pc.match_substring_regex(pieces, self._special.pattern),
        )
        delimited = pc.replace_substring_regex(
            pc.utf8_lower(pc.if_else(use_fast_path, pieces, "")), _WORD_PATTERN, r" \0"
        )
        fast_path_words = pc.list_slice(
            pc.split_pattern(delimited.cast(pa.binary()), " "), 1
        )
        use_fallback = ~use_fast_path.to_numpy(zero_copy_only=False)
        combined_words = pa.concat_arrays(
            [fast_path_words, self._split(pieces.filter(use_fallback))]
        )
        take_indices = np.where(
            use_fallback,
            len(fast_path_words) + np.cumsum(use_fallback) - 1,
            np.arange(len(fast_path_words)),
        )
        return PretokenizedTexts(
            *_dictionary_encode(combined_words.take(take_indices)), piece_indices
        )

    def _split(self, pieces: pa.StringArray) -> pa.ListArray:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer

        def pretokenize(piece: bytes) -> list[bytes]:
            words = []
            for i, segment in enumerate(
                self._special.split(piece.decode(errors="replace"))
            ):
                if i % 2:
                    words.append(segment.encode())
                elif segment:
                    normalized = (
                        normalizer.normalize_str(segment) if normalizer else segment
                    )
                    words += (
                        token_to_bytes(word)
                        for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    )
            return words

        return pa.array(
            map(pretokenize, pieces.cast(pa.binary()).to_pylist()),
            pa.list_(pa.binary()),
        )


class Encoder:
    """Encodes texts with the given word encoder, caching token ids for a bounded number of words.

    Ids are stored as int32 bytes, so concatenating them takes a single copy.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
    ) -> None:
        self._vocabulary = vocabulary
        self._encode_words = encode_words
        self._known = {
            token: np.int32(token_id).tobytes()
            for token, token_id in vocabulary.special_ids.items()
        }

    def encode(self, texts: pa.StringArray, end_id: int | None = None) -> pa.ListArray:
        """Return the token ids of each text, followed by ``end_id`` if given."""
        words = self._vocabulary.words(texts)
        encoded = words.join(
            pa.array(
                self._ids_of(words.distinct.to_numpy(zero_copy_only=False)), pa.binary()
            )
        )
        terminator = b"" if end_id is None else np.int32(end_id).tobytes()
        ids = np.frombuffer(terminator.join([*encoded.to_pylist(), b""]), np.int32)
        return list_array(
            ids,
            (pc.binary_length(encoded).to_numpy() + len(terminator)) // ids.itemsize,
        )

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        """Look up token ids, encoding cache misses. The cache never evicts, as frequent words tend to appear early."""
        token_ids = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(token_ids) if ids is None]
        uncached_words = words[miss_indices].tolist()
        for i, word, ids in zip(
            miss_indices, uncached_words, self._encode_words(uncached_words)
        ):
            token_ids[i] = ids
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(word) <= _MAX_CACHED_WORD_BYTES
            ):
                self._known[word] = ids
        return token_ids


def read_vocabulary(path: str | None = None) -> bytes:
    """Read a tokenizer file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_FILE}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()


def bytes_to_token(word: bytes) -> str:
    """Convert a word to the byte-level BPE alphabet, which has one character per byte."""
    return (
        word.decode()
        if word.isalpha()
        else word.decode("latin-1").translate(_BYTE_TO_UNICODE)
    )


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token to raw bytes; the inverse of ``bytes_to_token``."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else step.get(sequence_key, [step])


def _dictionary_encode(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """Return a dictionary of the distinct list elements, and the lists as indices into it."""
    encoded = lists.flatten().dictionary_encode()
    return encoded.dictionary, list_array(
        encoded.indices, lists.value_lengths().to_numpy()
    )
