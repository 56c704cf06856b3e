"""Token ids of texts, with every distinct word encoded once per Python worker.

The public tokenizers split a text before a space that follows a character, so the pieces between can
be encoded on their own.  Texts where runs of white space could be split otherwise are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barlake.llm.textblocks import text_blocks

#: Distinct pieces that a Python worker remembers; the memory starts afresh beyond it.
REMEMBERED = 250_000
#: Marks the cuts; a text that holds it is encoded whole.
_CUT = "\x1f"
#: White space whose split depends on what follows, as an RE2 pattern.
_WHOLE = r"[\s\x1c-\x1f\x{85}\x{A0}\x{1680}\x{180E}\x{2000}-\x{200B}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]{2}|\x1f|^\s|\s$"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task.

    Spark runs one task per core, so the tokenizer gets no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def encoded_blocks(
    batches: Iterable[pa.RecordBatch], column: str, path: str, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Encode a text column without nulls: yields (rows, ids, offsets), each document closed by ``end_id``."""
    for rows, _, _ in text_blocks(batches, column):
        ids, counts = word_encoder(path).encode(rows.column(column))
        ends = np.cumsum(counts)
        yield rows, np.insert(ids, ends, end_id), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


class WordEncoder:
    """Encodes columns of texts to flat id arrays."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and the number of ids of each text."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes

    def _places_of(self, pieces: list[str]) -> np.ndarray:
        new = [p for p in pieces if p not in self._places]
        if len(new) + len(self._places) > REMEMBERED:
            self._forget()
            new = pieces
        if new:
            ids, sizes = self._encode(new)
            self._places.update(zip(new, range(len(self._places), len(self._places) + len(new)), strict=True))
            self._ids = np.concatenate([self._ids, ids])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
        return np.fromiter(map(self._places.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column without nulls, one text after the other, and the number of each text's ids."""
        whole = pc.match_substring_regex(texts, _WHOLE)
        cut = pc.replace_substring(pc.if_else(whole, "", texts), " ", _CUT + " ")
        lists = pc.split_pattern(cut, _CUT)
        pieces = lists.flatten().dictionary_encode()
        places = self._places_of(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        starts, sizes = self._ends[places], self._ends[places + 1] - self._ends[places]
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(starts - ends + sizes, sizes) + np.arange(int(sizes.sum()))]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])]
        counts = np.diff(bounds)
        rest = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if not len(rest):
            return ids, counts
        apart, apart_sizes = self._encode(texts.take(pa.array(rest)).to_pylist())
        at = np.repeat(bounds[rest], apart_sizes)  # texts encoded whole have no ids in between yet
        counts[rest] = apart_sizes
        return np.insert(ids, at, apart), counts
