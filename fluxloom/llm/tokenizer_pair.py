"""A byte-level BPE tokenizer (A) and a SentencePiece one (B), applied to the same batch of texts.

Neither joins a space to the visible character before it, so a text's tokens are those of its words, each taken with
the space in front of it. Only the distinct words of a batch are therefore handed to the libraries.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
MAX_FILE_BYTES = 64 * 2**20
ID_BITS = 20

# The bytes that byte-level BPE writes as themselves. The others become U+0100 and up, in their order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# How SentencePiece writes a space, and a single byte.
_SPACE_MARK = "▁"
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

_WORDS_PER_BATCH = 4096


def read_definitions(
    tokenizer_a: str | None, tokenizer_b: str | None
) -> tuple[bytes, bytes]:
    """The contents of both tokenizers' files, by default `DEFAULT_FILES` in the folder `$TOKENIZER_DIR`."""
    given = zip((tokenizer_a, tokenizer_b), DEFAULT_FILES)
    paths = [
        Path(path or Path(os.environ["TOKENIZER_DIR"], name)) for path, name in given
    ]
    if too_large := [path for path in paths if path.stat().st_size > MAX_FILE_BYTES]:
        raise ValueError(f"{too_large[0]} is too large to send to every task")
    return tuple(path.read_bytes() for path in paths)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """One tokenizer: how it encodes strings that begin with a space, and the bytes of each of its ids."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: pa.BinaryArray
    breaks_at_spaces: bool

    @classmethod
    def byte_level(cls, definition: bytes) -> Vocabulary:
        from tokenizers import Tokenizer

        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        settings = json.loads(definition) | {"truncation": None, "padding": None}
        tokenizer = Tokenizer.from_str(json.dumps(settings))
        splitter = settings["pre_tokenizer"] or {}
        tokenizer.encode_special_tokens = True
        as_latin = dict(
            zip(count(0x100), sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
        )
        entries = (
            tokenizer.id_to_token(number) or ""
            for number in range(max(tokenizer.get_vocab().values()) + 1)
        )
        is_plain = not settings["normalizer"] and all(
            token["special"] for token in settings["added_tokens"]
        )
        return cls(
            lambda words: [
                each.ids
                for each in tokenizer.encode_batch_fast(words, add_special_tokens=False)
            ],
            pa.array(
                [
                    entry.translate(as_latin).encode("latin-1", "replace")
                    for entry in entries
                ]
            ),
            is_plain
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True),
        )

    @classmethod
    def sentence_piece(cls, definition: bytes) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        def as_bytes(piece: str) -> bytes:
            byte = _BYTE_PIECE.fullmatch(piece)
            return (
                bytes.fromhex(byte[1])
                if byte
                else piece.replace(_SPACE_MARK, " ").encode()
            )

        processor = SentencePieceProcessor(model_proto=definition)
        pieces = processor.id_to_piece(list(range(len(processor))))
        return cls(
            # The library puts the first space in front by itself.
            lambda words: processor.encode([word[1:] for word in words], num_threads=1),
            pa.array(map(as_bytes, pieces)),
            not any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces),
        )

    def __post_init__(self) -> None:
        if len(self.token_bytes) > 2**ID_BITS:
            raise ValueError(f"a vocabulary may have at most {2**ID_BITS} ids")

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """The byte offset at which each of a run of tokens ends."""
        return pc.binary_length(self.token_bytes).to_numpy().take(ids).cumsum()

    def tokens_of(self, words: pa.BinaryArray) -> tuple[pa.ListArray, np.ndarray]:
        """Each word's ids, and whether their bytes spell exactly that word."""
        texts = (
            words[start : start + _WORDS_PER_BATCH].to_pylist()
            for start in range(0, len(words), _WORDS_PER_BATCH)
        )
        encoded = (
            self.encode([word.decode(errors="replace") for word in some])
            for some in texts
        )
        ids = pa.concat_arrays(
            [pa.array(some, pa.list_(pa.int32())) for some in encoded]
        )
        spelt = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self.token_bytes.take(ids.values)),
            b"",
        )
        return ids, pc.equal(spelt, words).to_numpy(zero_copy_only=False)


def split_into_words(
    texts: pa.BinaryArray, at_spaces: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Put a space before each text and cut it into words. Also returns where each text's words begin.

    A cut precedes a space that follows visible ASCII or a two-byte character from U+00C0 on, none of which is white
    space, unless that space ends the text. Fewer cuts would give the same tokens, only more slowly.
    """
    spaced = pc.binary_join_element_wise(b"", texts, b" ")
    _, offsets, content = spaced.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.frombuffer(content, np.uint8, bounds[-1])
    is_cut = np.zeros(bounds[-1] + 1, bool)
    if at_spaces:
        last, lead = data[1:-1], data[:-2]
        is_cut[2:-1] = (data[2:] == 0x20) & (
            (last > 0x20) & (last < 0x7F) | (lead >= 0xC3) & (lead < 0xE0)
        )
        is_cut[bounds[1:] - 1] = False
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), content]
    )
    return words.dictionary_encode(), np.searchsorted(cuts, bounds)
