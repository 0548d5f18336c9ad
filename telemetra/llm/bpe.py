"""Encode texts into BPE token ids and decode ids into text.

The symbols of a word form a doubly linked list, and a priority queue holds the merges of neighbours by
rank, then place.  The best merge joins its two symbols and queues the merges with its new neighbours.  A
queued merge whose symbols have changed meanwhile is stale and skipped.  Decoding looks the ids up in the
vocabulary and joins the strings.

Ids equal those of the tokenizers library without begin and end tokens, and so does the decoded text, special
tokens included.  Ids are packed as little-endian unsigned 32-bit integers.  Null and empty texts have no ids.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from telemetra.llm.common import small_batches
from telemetra.llm.pieces import Pieces, spelled

REMEMBERED = 600_000


class Encoder(dict):
    """Packed ids of a word, worked out when first asked for."""

    def __init__(self, spec: str):
        super().__init__()
        self.pieces = Pieces(spec)
        model = self.pieces.model
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(self.vocabulary[a], self.vocabulary[b]): (rank, self.vocabulary[a + b])
                       for rank, (a, b) in enumerate(pairs)}
        self.special = {text: array("I", [i]).tobytes() for text, i in self.pieces.added.items()}

    def merge(self, word: str) -> list[int]:
        """The ids of a word."""
        letters = list(spelled(word))
        letters[-1] += self.end
        ids: list[int | None] = [self.vocabulary[x] for x in letters]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges = self.merges
        queue = [(*merges[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in merges]
        queue = [(rank, i, new, a, b) for rank, new, i, a, b in queue]
        heapify(queue)
        while queue:
            _, i, new, a, b = heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # stale
            ids[i], ids[j] = new, None
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if found := merges.get((new, ids[k])):
                    heappush(queue, (found[0], i, found[1], new, ids[k]))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], new))):
                heappush(queue, (found[0], h, found[1], ids[h], new))
        return [x for x in ids if x is not None]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = self[word] = array("I", self.merge(word)).tobytes()
        return packed

    def encode(self, text: str | None) -> bytes:
        packed = []
        for i, part in enumerate(self.pieces.parts(text or "")):
            packed += [self.special[part]] if i % 2 else map(self.__getitem__, self.pieces.split(part))
        return b"".join(packed)


class Decoder:
    def __init__(self, spec: str):
        pieces = Pieces(spec)
        self.strings = {i: text for text, i in (pieces.model["vocab"] | pieces.added).items()}

    def decode(self, packed: bytes) -> str:
        return " ".join(map(self.strings.__getitem__, memoryview(packed).cast("I")))


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    return Encoder(spec)


@lru_cache(maxsize=2)
def decoder(spec: str) -> Decoder:
    return Decoder(spec)


def _replace(docs: DataFrame, old: str, new: str, kind: str, arrow: pa.DataType, convert) -> DataFrame:
    """`docs` with the column `old` replaced by the converted column `new`."""
    small_batches(docs.sparkSession)
    schema = StructType([f for f in docs.schema if f.name != old]).add(new, kind)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            at = batch.schema.get_field_index(old)
            column = pa.array(map(convert, batch.column(at).to_pylist()), arrow)
            rest = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in rest), column], [*(batch.schema.names[i] for i in rest), new])

    return docs.mapInArrow(batches, schema)


def encode_texts(docs: DataFrame, spec: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """`docs` with packed token ids in place of the text; `spec` is the text of the tokenizer's JSON file."""
    return _replace(docs, text, ids, "binary", pa.binary(), lambda t: encoder(spec).encode(t))


def decode_ids(docs: DataFrame, spec: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """`docs` with the decoded text in place of the packed token ids."""
    return _replace(docs, ids, text, "string", pa.string(), lambda x: decoder(spec).decode(x))
