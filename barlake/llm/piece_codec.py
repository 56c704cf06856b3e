"""SentencePiece ids of texts and back, with every distinct word of a block encoded once.

The library turns spaces into markers and puts one before the text.  Where no piece of the vocabulary
has a marker after another character, the text falls apart into words with their leading markers, and
these can be encoded on their own: a table of the distinct words gives the ids of all places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from barlake.llm.textblocks import text_blocks
from barlake.session import ship_package

#: Text bytes that share one table of distinct words.
BLOCK_BYTES = 4 << 20
_MARK = "▁"
#: Text that a vocabulary with its own rules for spaces or characters would change.
_PROBE = " a  b \t\n ﬁ éＡ　 "


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """Add ``ids``: the ids of ``text`` by the model at ``path``, closed by the model's end id.

    They are those of the library's own encoding of the whole text, without sampling.  A null or empty
    text has the end id alone; repeated rows stay; other columns pass through, but for one named ids,
    which is replaced.  A text is held in memory whole, with about 30 times its size in working arrays.
    """
    ship_package(docs.sparkSession)
    named = docs.drop("ids").withColumn("_text", F.coalesce("text", F.lit("")))
    schema = T.StructType([*named.drop("_text").schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])

    block = BLOCK_BYTES

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "_text", block):
            ids, ends = piece_encoder(path).encode(rows.column("_text"), data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            columns = [c for name, c in zip(rows.schema.names, rows.columns, strict=True) if name != "_text"]
            yield pa.RecordBatch.from_arrays([*columns, lists], schema.names)

    return named.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``: the text that the library makes of ``ids``; a null list gives a null."""
    ship_package(encoded.sparkSession)
    named = encoded.drop("decoded")
    schema = T.StructType([*named.schema, T.StructField("decoded", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                lists = rows.column("ids").to_pylist()
                texts = [None if ids is None else piece_encoder(path).library.decode(ids) for ids in lists]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], schema.names)

    return named.mapInArrow(decode, schema)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return PieceEncoder(path)


class PieceEncoder:
    """Encodes blocks of texts to flat id arrays."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        self._lone_mark = self.library.piece_to_id(_MARK)
        #: Whether texts can be cut before a space that follows another character.
        self.cuts = (
            self._lone_mark != self.library.unk_id()
            and self.library.normalize(_PROBE) == _MARK + _PROBE.replace(" ", _MARK)
            and not any(_MARK in piece.lstrip(_MARK) for piece in pieces)
        )

    def encode(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, each text closed by the end id, and where each text's ids start and end."""
        if not self.cuts:
            words, places, counts = texts.to_pylist(), np.arange(len(texts)), np.ones(len(texts), np.int64)
        else:
            words, places, counts = _distinct_words(data, offsets)
        found = self.library.encode(words, num_threads=1)
        if self.cuts and "" in words:
            found[words.index("")] = [self._lone_mark]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        table = np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        ends = np.cumsum(sizes[places])
        total = int(ends[-1]) if len(ends) else 0
        ids = table[np.repeat(starts[places] - ends + sizes[places], sizes[places]) + np.arange(total)]
        text_ends = np.concatenate([[0], ends])[np.cumsum(counts)]
        closed = np.insert(ids, text_ends, self.library.eos_id())
        return closed, np.concatenate([[0], text_ends + np.arange(1, len(text_ends) + 1)])


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of a block, the table place of every word, and the number of words of each text.

    A word starts at a space after another character and leaves out that space, for which the library
    puts a marker of its own; so an empty word is a lone space.
    """
    mark = np.frombuffer(_MARK.encode(), np.uint8)
    at = np.flatnonzero((data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2]))
    if len(at):  # a marker in a text counts as a space
        data = data.copy()
        data[at] = 0x20
        kept = np.ones(len(data), bool)
        kept[at + 1] = kept[at + 2] = False
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
        data = data[kept]
    space = data == 0x20
    left_out = np.zeros(len(data), bool)
    left_out[1:] = space[1:] & ~space[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    left_out[firsts] = False
    starts = left_out.copy()
    starts[firsts] = True
    before = np.concatenate([[0], np.cumsum(starts)])
    ends = np.concatenate([[0], np.cumsum(~left_out)])
    bounds = np.append(ends[np.flatnonzero(starts)], ends[-1]).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data[~left_out]))]
    words = pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers).dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), np.diff(before[offsets])
