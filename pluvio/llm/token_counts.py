"""Token counts of whole texts, exactly as a tokenizers vocabulary file gives them.

Only lengths leave the Python workers. Texts are cut where no token can reach across, so one
very long text is encoded in small pieces, and a piece that occurs again is not encoded again.
New pieces go to the tokenizer in batches of about equal bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pluvio.llm import text

#: Bytes that may belong to white space: ASCII controls and spaces, and parts of longer UTF-8 spaces.
MAYBE_SPACE = text.separators((0x00, 0x20), (0x80, 0x8A), (0x9F, 0xA0), (0xA8, 0xA9), (0xAF, 0xAF), (0xC2, 0xC2), (0xE1, 0xE3))
#: Bytes of text whose pieces are looked up at once, and those encoded at once.
SLICE_BYTES = 1 << 23
BATCH_BYTES = 1 << 18
#: Pieces whose token count a task remembers.
KNOWN_PIECES = 1 << 20
#: Longest piece that is encoded whole if it can be cut before an East Asian punctuation mark.
LONG_PIECE = 1 << 16
BEFORE_MARKS = re.compile(r"(?<=[^\W_])(?=[。，、！？；：」』）])")


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of pieces that can be encoded one by one, for texts that lie one after another.

    A byte-level vocabulary splits a text into words, numbers and marks first, and only a word's
    first character can be a space. So a single space between two other characters always
    begins a token.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        cut[1:-2] = (data[1:-1] == 0x20) & ~MAYBE_SPACE[data[:-2]] & ~MAYBE_SPACE[data[2:]]
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1])
    return starts, np.append(starts[1:], len(data))[: len(starts)]


@cache
def load(vocabulary: str) -> tuple[Tokenizer, dict[int, int]]:
    """A worker's tokenizer, and the token counts by piece hash that it keeps from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    coder = Tokenizer.from_str(vocabulary)
    coder.no_truncation()
    coder.no_padding()
    return coder, {}


def encoded_lengths(coder: Tokenizer, pieces: list[str]) -> list[int]:
    """Number of tokens of each piece, encoded in batches of about equal bytes."""
    batch = np.cumsum([len(x) for x in pieces]) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(batch)) + 1).tolist(), len(pieces)]
    return [len(x) for begin, end in pairwise(cuts) for x in coder.encode_batch_fast(pieces[begin:end], add_special_tokens=False)]


def _total(coder: Tokenizer, piece: str) -> int:
    return sum(encoded_lengths(coder, BEFORE_MARKS.split(piece)))


def count_tokens(coder: Tokenizer, column: pa.Array, known: dict[int, int]) -> Iterator[int]:
    """Number of tokens of each text; `known` keeps counts by piece hash for later calls."""
    for _, _, data, offsets in text.slices(column, SLICE_BYTES):
        starts, ends = cut_pieces(data, offsets)
        hashes, one, piece = np.unique(
            text.hash_spans(data, starts, ends, text.CASED_BYTE_VALUES), return_index=True, return_inverse=True)
        if len(known) > KNOWN_PIECES:
            known.clear()
        keys, body = hashes.tolist(), data.tobytes()
        new = [(key, body[starts[at] : ends[at]].decode()) for key, at in zip(keys, one.tolist(), strict=True) if key not in known]
        short = [(key, x) for key, x in new if len(x) <= LONG_PIECE]
        known.update(zip((key for key, _ in short), encoded_lengths(coder, [x for _, x in short]), strict=True))
        known.update((key, _total(coder, x)) for key, x in new if len(x) > LONG_PIECE)
        counts = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))
        sums = np.concatenate([[0], np.cumsum(counts[piece])])
        first = np.searchsorted(starts, offsets)
        yield from (sums[first[1:]] - sums[first[:-1]]).tolist()


def with_token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text.

    `vocabulary` is a local tokenizers file (.json) of a byte-level vocabulary, sent to the
    executors with the task. No special tokens are added; one written in a text counts as the
    library counts it by default. NULL counts as an empty text, with 0 tokens. Each row is
    counted, also if it repeats another; columns other than doc_id and text are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, known = load(shared.value)
        for batch in batches:
            counts = pa.array(count_tokens(coder, batch.column("text"), known), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
