"""Packs documents into training sequences of several permitted lengths.

Documents are cut at the largest length, dealt into even parts, and each part is packed
best-fit, longest first: a piece goes where it leaves the least room; if nothing has room,
the length opens that costs least for each token it can still take. Every sequence finally
shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.sources.sinks import stored

#: Permitted sequence lengths and the relative cost of a training step over each:
#: linear work, a fixed part for every sequence, and attention that grows with the square.
COSTS = {length: 64 + length + length**2 / 65536 for length in (1024, 2048, 4096, 8192)}
PART_TOKENS = 20_000_000
#: Words whose token count a task remembers.
KNOWN_PIECES = 500_000
#: Words, numbers, punctuation and spaces that the byte-pair vocabulary never merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SEQUENCES = "sequence_id long, capacity int, n_tokens int, pieces array<struct<doc_id: long, start: long, n_tokens: int>>"


def with_token_count(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and n_tokens of each text; `vocabulary` is a local file of byte-pair ranks."""
    with open(vocabulary, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        pairs = map(bytes.split, ranks.value.splitlines())
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        known: dict[str, int] = {}

        def tokens(word: str) -> int:
            if word not in known:
                if len(known) >= KNOWN_PIECES:
                    known.clear()
                known[word] = len(coder.encode_ordinary(" " + word))
            return known[word]

        def total(body: str) -> int:
            # No piece of the split pattern goes on past a space before a word, so the
            # words between such spaces can be counted one by one.
            first, *words = re.split(r" (?=\S)", body) if "  " in body else body.split(" ")
            return len(coder.encode_ordinary(first)) + sum(n * tokens(word) for word, n in Counter(words).items())

        for batch in batches:
            counts = [total(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def pack(lengths: list[int], costs: Mapping[int, float]) -> tuple[list[int], list[int]]:
    """Sequence number of each piece, and each sequence's final length; lengths are descending."""
    sizes = sorted(costs)
    rest, room = sum(lengths), []
    open_at: dict[int, list[int]] = defaultdict(list)
    placed, used = [], []
    for length in lengths:
        at = bisect_left(room, length)
        if at < len(room):
            left = room[at]
            number = open_at[left].pop()
            if not open_at[left]:
                room.pop(at)
        else:
            left = min((s for s in sizes if s >= length), key=lambda s: costs[s] / min(s, rest))
            number = len(used)
            used.append(0)
        rest -= length
        left -= length
        if left:
            if not open_at[left]:
                insort(room, left)
            open_at[left].append(number)
        used[number] += length
        placed.append(number)
    return placed, [sizes[bisect_left(sizes, u)] for u in used]


def pack_documents(counted: DataFrame, costs: Mapping[int, float] | None = None) -> DataFrame:
    """Training sequences that hold every token of every document once.

    `counted` has an integer doc_id and n_tokens; documents without tokens are left out,
    and rows that repeat a doc_id are packed each. A piece is `n_tokens` of a document from
    token `start`. Returns sequence_id, capacity, n_tokens (the filled part) and pieces.
    """
    costs = dict(costs or COSTS)
    longest = max(costs)
    starts = F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(longest).cast("long"))
    pieces = stored(
        counted.filter("n_tokens > 0").select("doc_id", "n_tokens", F.explode(starts).alias("start"))
        .select("doc_id", "start", F.least(F.col("n_tokens") - F.col("start"), F.lit(longest)).cast("int").alias("n_tokens")),
        "pieces")
    parts = -(-(pieces.agg(F.sum("n_tokens")).first()[0] or 1) // PART_TOKENS)

    def pack_part(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["n_tokens", "doc_id", "start"], ascending=[False, True, True])
        placed, capacity = pack(part["n_tokens"].tolist(), costs)
        filled: list[list[dict]] = [[] for _ in capacity]
        for number, row in zip(placed, part[["doc_id", "start", "n_tokens"]].to_dict("records"), strict=True):
            filled[number].append(row)
        first = int(part["part"].iloc[0]) << 32
        return pd.DataFrame({
            "sequence_id": range(first, first + len(capacity)), "capacity": capacity,
            "n_tokens": [sum(p["n_tokens"] for p in x) for x in filled], "pieces": filled})

    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).alias("part")
    return pieces.select("*", part).groupBy("part").applyInPandas(pack_part, SEQUENCES)
