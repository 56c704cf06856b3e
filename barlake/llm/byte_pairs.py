"""Byte-level BPE ids by way of token ranks, about four times as fast as by merge rules."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from barlake.llm.textblocks import text_blocks
from barlake.llm.tokens import encoded_blocks

#: How these vocabularies split a text before its bytes are merged.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: How vocabularies that mark the end of each word split a text, once it is in composed form and lower case.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END = "</w>"
_SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def token_bytes(path: str) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary file, without its special tokens.

    The file writes bytes that are no visible characters as characters from U+0100 on.  Raises
    ``ValueError`` for a vocabulary of another kind, or whose ids don't follow the order of its merge rules.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    model, split = vocabulary["model"], vocabulary["pre_tokenizer"] or {}
    if vocabulary["normalizer"] or split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space"):
        raise ValueError(f"{path} doesn't split plain text by the common pattern")
    check_ranks(path, model)
    codes = byte_codes()
    return {bytes(codes[c] for c in token): i for token, i in model["vocab"].items() if all(c in codes for c in token)}


def byte_codes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def check_ranks(path: str, model: dict) -> None:
    """Raise ``ValueError`` unless ids follow the order of the merge rules."""
    merged = [model["vocab"]["".join(rule if isinstance(rule, list) else rule.split(" "))] for rule in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"ids of {path} are no ranks")


def ranked_blocks(
    batches: Iterable[pa.RecordBatch], column: str, path: str, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Like :func:`barlake.llm.tokens.encoded_blocks`, by ranks where the vocabulary allows it.

    Special tokens in a text count as such.
    """
    try:
        encoder = rank_encoder(path)
    except ValueError:
        yield from encoded_blocks(batches, column, path, end_id)
        return
    end = np.array([end_id], np.uint32)
    for rows, _, _ in text_blocks(batches, column):
        ids = [part for text in rows.column(column).to_pylist() for part in (encoder.encode(text, special=True), end)]
        bounds = np.cumsum([0, *map(len, ids)])[::2]
        yield rows, np.concatenate(ids), bounds


@lru_cache(maxsize=1)
def rank_encoder(path: str) -> RankEncoder:
    """The encoder of this Python worker, kept from task to task."""
    with open(path, encoding="utf-8") as file:
        marked = json.load(file)["model"].get("end_of_word_suffix")
    return WordRankEncoder(path) if marked else RankEncoder(path)


class RankEncoder:
    """Encodes texts as the tokenizers library does."""

    def __init__(self, path: str):
        self.tokens, pattern = self._ranks(path)
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.tokens, special_tokens={})
        self._library = Tokenizer.from_file(path)
        self._special = [token.content for token in self._library.get_added_tokens_decoder().values()]

    def _ranks(self, path: str) -> tuple[dict[bytes, int], str]:
        """The tokens with their ids, and how a prepared text splits."""
        return token_bytes(path), PATTERN

    def _prepared(self, text: str) -> str:
        return text

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """The ids of a text; special tokens in it are plain text unless ``special``."""
        if not (special and any(token in text for token in self._special)):
            try:
                return self._encoding.encode_to_numpy(self._prepared(text), disallowed_special=())
            except ValueError:  # the pattern gives up on millions of white space characters in a row
                pass
        self._library.encode_special_tokens = not special
        return np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32)


def word_token_bytes(path: str) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary file that marks the end of each word; here a space marks it.

    Raises ``ValueError`` for a vocabulary of another kind, or whose ids don't follow the order of its merge rules.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    model = vocabulary["model"]
    changes = [step["type"] for step in (vocabulary["normalizer"] or {}).get("normalizers", [])]
    splits = [step.get("pattern", {}).get("Regex") for step in (vocabulary["pre_tokenizer"] or {}).get("pretokenizers", [])]
    if changes != ["NFC", "Replace", "Lowercase"] or splits != [WORD_PATTERN, None] or model["end_of_word_suffix"] != _WORD_END:
        raise ValueError(f"{path} doesn't split plain text by the common pattern")
    check_ranks(path, model)
    codes = byte_codes()
    spelt = {token.removesuffix(_WORD_END) + " " * token.endswith(_WORD_END): i for token, i in model["vocab"].items()}
    return {bytes({" ": 0x20}.get(c) or codes[c] for c in token): i for token, i in spelt.items()}


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For every code point: L for a letter, N for a number, a space for white space, 0 for all others."""
    first = np.frombuffer("".join(unicodedata.category(chr(c))[0] for c in range(0x110000)).encode(), np.uint8)
    kinds = np.where((first == ord("L")) | (first == ord("N")), first, 0).astype(np.uint8)
    kinds[_SPACES] = ord(" ")
    return kinds


def marked_words(text: str) -> str:
    """``text`` in composed form and lower case, with a space after each of its words and no other ones.

    Words are those of ``WORD_PATTERN``: runs of letters or of symbols, single digits, and short forms such as 's.
    """
    # a capital sigma has the same small form everywhere, unlike in Python
    points = np.frombuffer(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower().encode("utf-32-le"), np.uint32)
    kinds = _kinds()[points]
    ends = np.ones(len(points), bool)
    ends[:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == ord("N"))
    quotes = np.flatnonzero(points == ord("'"))
    for at in quotes[(quotes == 0) | (kinds[quotes - 1] != 0)].tolist():
        after = points[at + 1 : at + 3].tobytes().decode("utf-32-le")
        size = 1 if after[:1] in ("s", "t", "m", "d") else 2 if after in ("re", "ve", "ll") else 0
        if size:
            ends[at : at + size] = False
            ends[at + size] = True
    inside = kinds != ord(" ")
    ends, points = ends[inside], points[inside]
    return np.insert(points, np.flatnonzero(ends) + 1, ord(" ")).tobytes().decode("utf-32-le")


class WordRankEncoder(RankEncoder):
    """The same for vocabularies that mark the end of each word.

    The mark joins a word's last byte before all other merges, as the tokens of one byte and the mark have the lowest ranks.
    """

    def _ranks(self, path: str) -> tuple[dict[bytes, int], str]:
        return word_token_bytes(path), "[^ ]+ "

    def _prepared(self, text: str) -> str:
        return marked_words(text)
