"""Compute the exact byte-level BPE token count of every prefix of a text using dynamic programming.

A BPE encoding is the unique token sequence in which no adjacent pair would have been merged differently. So exactly
one of the tokens that a prefix ends with is compatible with the last token of the preceding text, and
count[end] = count[end - len(token)] + 1 (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).

Each state transition depends only on the last few bytes, and the same byte sequences recur often. Transitions are
therefore memoized, so most characters cost a single lookup.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import accumulate, pairwise
from math import inf
from sys import intern
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from fluxloom.llm.step_cache import StepCache

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isspace() or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# The pre-tokenizer splits text into these contractions, runs of letters, digits or other symbols (each with its
# leading space), and runs of whitespace. Tokens never cross a pre-token boundary.
_CONTRACTIONS = frozenset(["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"])
_HALF_CONTRACTIONS = frozenset(["'r", "'v", "'l"])
_SAMPLE_OF_KIND = {"letter": "a", "digit": "0", "sign": "!"}

_WORDS_PER_SEGMENT = 8


class _TableTail(NamedTuple):
    """The trailing rows of a pre-token's DP table, which are the only rows later bytes can reference."""

    tail: str = ""
    """The longest suffix of the pre-token that is a proper prefix of some token."""
    last_tokens: tuple[str, ...] = ("",)
    """The last token of the prefix ending just before the tail, and of the prefix ending at each tail byte."""
    counts: tuple[int, ...] = (0,)
    """The token count of each of those prefixes, relative to the count of the whole pre-token."""


class _PrefixState(NamedTuple):
    """The state needed to extend a prefix."""

    piece: str
    """The last pre-token's character class or, if it may still be re-split, the characters that decide the split."""
    rows: _TableTail
    step: int
    """The token count delta caused by the prefix's last character."""


def validate_tokenizer(config: dict) -> None:
    """Raise `ValueError` if prefix counts would not be exact for this tokenizer config."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "prefix counts need a plain byte-level BPE tokenizer that does not alter its input"
        )


class _Recurrence:
    """The DP state transition from one prefix to the next for a list of BPE merges."""

    def __init__(self, merges: list[tuple[str, str]]):
        self._rank = {pair: rank for rank, pair in enumerate(merges)}
        self._origin = {
            left + right: (rank, left, right)
            for rank, (left, right) in enumerate(merges)
        }
        self._token_starts = {
            token[:end] for token in self._origin for end in range(len(token))
        }
        self._kinds: dict[str, str] = {}

    def after(self, state: _PrefixState, character: str) -> _PrefixState:
        """Extend the last pre-token or start a new one, pre-tokenizing as if the text ended with this character."""
        pretoken = state.piece
        kind = self._kind_of(character)
        if pretoken + character in _CONTRACTIONS:
            return _PrefixState(
                "",
                _TableTail(),
                self._extend(_TableTail(), pretoken + character)[1] - len(pretoken),
            )
        if pretoken + character in _HALF_CONTRACTIONS:
            return _PrefixState(
                pretoken + character, *self._extend(_TableTail(), character)
            )
        if kind == "space":
            return _PrefixState(
                character,
                *self._extend(
                    state.rows if pretoken.isspace() else _TableTail(), character
                ),
            )
        if kind == (
            "sign"
            if pretoken == "'"
            else "letter" if pretoken in _HALF_CONTRACTIONS else pretoken
        ):
            return _PrefixState(kind, *self._extend(state.rows, character))
        # Split off a whitespace run's last character: a plain space joins the next pre-token, any other forms its own.
        if pretoken == " ":
            rows, delta = self._extend(_TableTail(), pretoken + character)
            return _PrefixState(kind, rows, delta - state.step)
        rows, delta = self._extend(_TableTail(), character)
        if pretoken.isspace():
            delta += self._extend(_TableTail(), pretoken)[1] - state.step
        return _PrefixState(character if character == "'" else kind, rows, delta)

    def _kind_of(self, character: str) -> str:
        """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
        if character not in self._kinds:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            matches = (
                kind
                for kind, sample in _SAMPLE_OF_KIND.items()
                if len(pre_tokenize(sample + character)) == 1
            )
            self._kinds[character] = next(matches, "space")
        return self._kinds[character]

    def _extend(self, rows: _TableTail, characters: str) -> tuple[_TableTail, int]:
        """Append a DP row for each byte of `characters` and return the new table tail and the token count delta."""
        tail, last_tokens, counts = rows
        for byte in (
            characters.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        ):
            suffixes = [tail[start:] + byte for start in range(len(tail) + 1)]
            for token in suffixes:
                if token == byte or (
                    token in self._origin
                    and self._stay_apart(last_tokens[-len(token)], token)
                ):
                    break
            last_tokens += (intern(token),)
            counts += (counts[-len(token)] + 1,)
            tail = intern(next(filter(self._token_starts.__contains__, suffixes), ""))
        delta, tail_start = counts[-1], -1 - len(tail)
        return (
            _TableTail(
                tail,
                last_tokens[tail_start:],
                tuple(count - delta for count in counts[tail_start:]),
            ),
            delta,
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        rank_limit = inf
        while self._rank.get((left, right), inf) >= rank_limit:
            left_rank, _, left_suffix = self._origin.get(left, (-1, "", ""))
            right_rank, right_prefix, _ = self._origin.get(right, (-1, "", ""))
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = (
                    right_prefix,
                    right_rank + 1,
                )  # Merges of equal rank are applied left to right.
            else:
                return True
        return False


class PrefixCounter:
    """Counts prefix tokens exactly as `tokenizers` does for the same config, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        validate_tokenizer(config)
        merges = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in config["model"]["merges"]
        ]
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._cache = StepCache(
            _Recurrence(merges).after, _PrefixState("", _TableTail(), 0)
        )

    def steps(self, texts: Sequence[str]) -> list[bytes]:
        """Return each text's token count deltas between consecutive prefixes, as one signed byte per character."""
        offsets = list(accumulate(map(len, texts), initial=0))
        matches = (
            (start, match)
            for start, text in zip(offsets, texts)
            for match in self._special.finditer(text)
        )
        special_spans = {
            start + match.end(): start + match.start() for start, match in matches
        }
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        characters = code_points.view("<U1")
        # No state carries over from a word to the following whitespace, so the DP table can be reset there.
        word_ends = 1 + np.flatnonzero(
            np.isin(code_points[1:], list(b" \n"))
            & ~np.strings.isspace(characters[:-1])
        )
        deltas = self._cache.walk(
            code_points,
            np.union1d([*offsets, *special_spans], word_ends[::_WORDS_PER_SEGMENT]),
        )
        for end, start in special_spans.items():
            # A special token is counted as ordinary text until its last character collapses it into one token.
            deltas[end - 1] = 1 - deltas[start : end - 1].sum()
        return [deltas[start:end].tobytes() for start, end in pairwise(offsets)]
