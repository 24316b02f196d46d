"""Packing of tokenised documents into training sequences of several permitted lengths.

Documents are cut into pieces of at most the largest length and packed by best fit: the longest
piece first, into the open sequence it fills most tightly. If none has room, a new sequence is
opened at the length that would leave the smallest share unused after the pieces still waiting.
Last, every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

_SEQUENCES_AT_ONCE = 64
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
#: How the tokenizer's vocabulary expects text to be split before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: The tokenizer takes time and stack for every run of characters that it can't split, so longer
#: ones are cut for it.
_RUN = 1000
_ONE_KIND = re.compile(rf"\s{{{_RUN}}}|[^\W\d_]{{{_RUN}}}|\d{{{_RUN}}}|(?:_|[^\w\s]){{{_RUN}}}")


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Tokens of a text of any length; decoded, they give the same text.

    A run of over 2,000 blanks, letters, digits or other marks is cut at least that often.
    """
    cuts = [at + _RUN for at in range(0, len(text), _RUN) if _ONE_KIND.match(text, at)]
    return np.concatenate([np.array(encoding.encode_ordinary(text[start:end]), np.int32)
                           for start, end in pairwise(sorted({0, *cuts, len(text)}))]
                          or [np.empty(0, np.int32)])


def best_fit(sizes: list[int], capacities: tuple[int, ...]) -> list[tuple[int, list[int]]]:
    """Sequences as ``(length, indices of pieces)``; no piece may exceed the largest length."""
    waiting = sorted(sizes)
    room: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        waiting.pop()
        at = bisect_left(room, (sizes[i], -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = _cheapest(sizes[i], capacities, waiting), len(bins)
            bins.append([])
        bins[number].append(i)
        if left > sizes[i]:
            insort(room, (left - sizes[i], number))
    return [(min(c for c in capacities if c >= sum(sizes[i] for i in b)), b) for b in bins]


def _cheapest(size: int, capacities: tuple[int, ...], waiting: list[int]) -> int:
    """The permitted length with the smallest unused share once waiting pieces fill it up."""
    def unused(capacity: int) -> float:
        left, end = capacity - size, len(waiting)
        while left and (end := bisect_right(waiting, left, 0, end)):
            left, end = left - waiting[end - 1], end - 1
        return left / capacity

    return min((c for c in capacities if c >= size), key=lambda c: (unused(c), -c))


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token ranks of a vocabulary file; by default one in the folder ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   capacities: tuple[int, ...] = SEQUENCE_LENGTHS, vocabulary: str | None = None,
                   window_tokens: int = 2_000_000) -> DataFrame:
    """One row per training sequence, with every token of every document in exactly one.

    ``sequence_id``, ``capacity``, ``n_tokens``, ``pieces`` (document, first token in it, tokens)
    and ``tokens``, the pieces' token ids one after the other; ids beyond ``n_tokens`` up to
    ``capacity`` are padding and not stored. Each document ends with an end-of-text token, so
    missing and empty texts take one token, and a long text takes several pieces. Each task packs its own rows, ``window_tokens`` at
    a time, so nothing is shuffled and memory stays bounded.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    id_type = docs.schema[id_column].dataType.simpleString()
    capacities = tuple(sorted(capacities))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks.value,
                                     special_tokens={})
        task, number = TaskContext.get().partitionId(), 0
        for ids, starts, tokens in _windows(batches, encoding, len(ranks.value), capacities[-1],
                                            window_tokens):
            packed = best_fit([len(t) for t in tokens], capacities)
            for first in range(0, len(packed), _SEQUENCES_AT_ONCE):
                some = packed[first:first + _SEQUENCES_AT_ONCE]
                yield _sequences(f"{task}-{number}", some, ids, starts, tokens, id_column)
                number += 1

    return docs.select(id_column, text_column).mapInArrow(
        pack, f"sequence_id string, capacity int, n_tokens int, pieces array<struct<"
              f"`{id_column}`:{id_type},start:bigint,n_tokens:int>>, tokens array<int>")


def _sequences(name: str, packed, ids, starts, tokens, id_column: str) -> pa.RecordBatch:
    order = [i for _, members in packed for i in members]
    used = [sum(len(tokens[i]) for i in members) for _, members in packed]
    cuts = np.cumsum([0, *(len(members) for _, members in packed)], dtype=np.int32)
    pieces = pa.StructArray.from_arrays(
        [pa.concat_arrays([ids[i] for i in order]), pa.array([starts[i] for i in order], pa.int64()),
         pa.array([len(tokens[i]) for i in order], pa.int32())],
        names=[id_column, "start", "n_tokens"])
    flat = pa.array(np.concatenate([tokens[i] for i in order]))
    return pa.RecordBatch.from_arrays(
        [pa.array([f"{name}-{k}" for k in range(len(packed))]),
         pa.array([capacity for capacity, _ in packed], pa.int32()), pa.array(used, pa.int32()),
         pa.ListArray.from_arrays(pa.array(cuts), pieces),
         pa.ListArray.from_arrays(pa.array(np.cumsum([0, *used], dtype=np.int32)), flat)],
        names=["sequence_id", "capacity", "n_tokens", "pieces", "tokens"])


def _windows(batches, encoding, end_of_text: int, longest: int, window_tokens: int):
    """Ids, first tokens and token ids of pieces, gathered until a window is full."""
    ids, starts, tokens, total = [], [], [], 0
    for batch in batches:
        for row, text in enumerate(batch.column(1)):
            encoded = np.append(encode(encoding, text.as_py() or ""), np.int32(end_of_text))
            for start in range(0, len(encoded), longest):
                ids.append(batch.column(0).slice(row, 1))
                starts.append(start)
                tokens.append(encoded[start:start + longest])
            total += len(encoded)
            if total >= window_tokens:
                yield ids, starts, tokens
                ids, starts, tokens, total = [], [], [], 0
    if tokens:
        yield ids, starts, tokens
