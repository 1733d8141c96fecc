"""Tokenize whole documents using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelwise.llm.arrays import Ragged, to_bytes_list, lengths_to_offsets
from reelwise.llm.text import is_whitespace, split_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Limits for the per-task token ID cache: number of entries and size of each cached text piece.
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_BYTES = 64

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Byte-level vocabularies map these bytes, in order, to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token ID."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, end_id: int, path: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``.

        The file only needs to exist on the driver.
        """
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = file.read_text(encoding="utf-8")
        size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(spark.sparkContext.broadcast(definition), size, end_id)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        """Yield the ``doc_id`` values and the token IDs of each ``text``, with ``end_id`` appended.

        Runs inside a Spark task. Texts are not truncated.
        """
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or TextEncoder(self.definition.value)
            ids = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids.values, ids.bounds[1:], self.end_id)
            yield batch["doc_id"], Ragged(
                terminated_ids, lengths_to_offsets(ids.lengths + 1)
            )


class TextEncoder:
    """Encodes text to the same IDs as ``Tokenizer.encode`` with ``add_special_tokens=False``.

    A plain byte-level BPE never merges across pre-tokenization boundaries, such as the start of a
    word. For such tokenizers, texts are split at those boundaries and each distinct piece is
    tokenized only once.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_pieces = _is_plain_byte_level(config)
        self._remembered: dict[bytes, bytes] = {}
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._merge_word = self._tokenizer.model.tokenize

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._by_pieces:
            return _unpack_token_ids(list(map(self._encode_text, texts.to_pylist())))
        raw = Ragged.from_binary(texts)
        boundaries = self._safe_cuts(raw)
        pieces = Ragged(raw.values, boundaries).to_binary().dictionary_encode()
        ids = _unpack_token_ids(self._look_up(to_bytes_list(pieces.dictionary))).take(
            pieces.indices.to_numpy()
        )
        return Ragged(ids.values, ids.bounds[np.searchsorted(boundaries, raw.bounds)])

    def _safe_cuts(self, texts: Ragged) -> np.ndarray:
        """Return the byte offsets where texts can be split without changing pre-tokenization."""
        data = texts.values
        is_space = is_whitespace(data)
        is_non_space = ~np.logical_or.reduce(
            [is_space, *(data == lead for lead in _MULTIBYTE_WHITESPACE_LEAD_BYTES)]
        )
        is_non_space[texts.bounds[:-1][texts.lengths > 0]] = False
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        # U+00C0 to U+00FF are also letters, except U+00D7 and U+00F7.
        is_letter[1:] |= (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)
        is_last_space = is_space[:-1] & is_non_space[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_last_space
        is_boundary[1:-1] |= is_last_space & (data[:-1] != ord(" "))
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        content = data.tobytes()
        for token in self._added_tokens:
            pos = -1
            while (pos := content.find(token, pos + 1)) >= 0:
                is_boundary[max(pos - 1, 0) : pos + len(token)] = False
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        return [
            self._remembered.get(piece) or self._encode_piece(piece) for piece in pieces
        ]

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode()
        # Skip pre-tokenization for a single word; it is slower than the BPE merges themselves.
        if text.removeprefix(" ").isalpha():
            tokens = self._merge_word(
                piece.decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            ids = array("I", [token.id for token in tokens]).tobytes()
        else:
            ids = self._encode_text(text)
        if (
            len(piece) <= _MAX_CACHED_PIECE_BYTES
            and len(self._remembered) < _MAX_CACHED_PIECES
        ):
            self._remembered[piece] = ids
        return ids

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _unpack_token_ids(packed_ids: list[bytes]) -> Ragged:
    return Ragged.from_binary(pa.array(packed_ids, pa.large_binary()), np.uint32)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and not any(
            token["content"].strip().isalpha() for token in config["added_tokens"]
        )
        and not any(token["content"].isspace() for token in config["added_tokens"])
    )
