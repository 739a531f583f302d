"""Finds benchmark items inside training documents.

The items form an inverted index with BM25 weights, scaled so that an item's own words
score 1. Every document is cut into overlapping passages, long enough that any item fits
whole into one, and each passage is a query that must return all items above a threshold.
As in block-max WAND, a passage is dropped when the largest weights of its words can't
reach the threshold, then single blocks of items by the largest weights within the block;
only what is left is scored. Retrieved items count if both question and answer occur, whole
or with a few words edited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm import text
from pluvio.sources.sinks import stored

K1, B = 1.2, 0.75
THRESHOLD = 0.6
#: Least share of the question and of the answer that a passage must hold.
OVERLAP = 0.6
BLOCK_ITEMS = 16
#: Characters of items in one index; more items are searched index by index.
INDEX_CHARS = 8_000_000
#: Postings that one step of a search looks at, beside those of a single passage.
SEARCHED = 1_000_000

FOUND = "doc_id long, item_id long, first_word long, score double, question_overlap double, answer_overlap double"


def word_edits(part: np.ndarray, words: np.ndarray) -> int:
    """Fewest words to replace, insert or delete until the part is a stretch of `words`."""
    place = np.arange(len(words) + 1)
    edits = np.zeros_like(place)
    for word in part:
        replaced = edits[:-1] + (words != word)
        edits = edits + 1
        np.minimum(edits[1:], replaced, out=edits[1:])
        edits = np.minimum.accumulate(edits - place) + place
    return int(edits.min())


def held_share(part: np.ndarray, words: np.ndarray) -> float:
    """Share of a part that occurs among `words`: of its runs of five words, or of its words in one stretch if that is more.

    An edited word breaks up to five runs, which are most or all of a short part's.
    """
    length = min(len(part), text.SHINGLE_WORDS)
    runs = float(np.isin(text.shingles(part, length), text.shingles(words, length)).mean())
    return runs if runs == 1 else max(runs, 1 - word_edits(part, words) / len(part))


def holds_item(parts: tuple[np.ndarray, np.ndarray], shares: list[float], words: np.ndarray, overlap: float) -> bool:
    """Whether enough of question and answer occurs, or the whole item but for one edited word.

    An answer of a single word must occur: with another word there, only the question does.
    """
    return min(shares) >= overlap or min(shares) > 0 and word_edits(np.concatenate(parts), words) <= 1


@dataclass
class Index:
    """Postings by word: those of word i lie from first[i] to first[i + 1], with item and weight.

    `blocks` has the same for blocks of items, with the largest weight in each block. The postings
    behind its entry k lie from block_at[k] to block_at[k + 1].
    """

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    most: np.ndarray
    block_first: np.ndarray
    blocks: np.ndarray
    block_weights: np.ndarray
    block_at: np.ndarray
    parts: list[tuple[np.ndarray, np.ndarray]]
    longest: int


@dataclass
class Benchmark:
    """Number of items, their mean length, and how many items hold each word (`words` in order)."""

    items: int
    mean_words: float
    words: np.ndarray
    held: np.ndarray


def item_words(body: str) -> list[np.ndarray]:
    """Word hashes of an item's question and of its answer, the last sentence."""
    stem, _, answer = body.strip().rstrip(".!?").rpartition(". ")
    halves = []
    for half in (stem, answer):
        data = np.frombuffer(half.encode(), np.uint8)
        found = text.find_words(data, np.array([0, len(data)]), text.PUNCTUATION)
        halves.append(text.hash_spans(data, found.starts, found.ends))
    return halves


def build_index(ids: list[int], texts: list[str], whole: Benchmark | None = None) -> Index | None:
    """Indexes items by their words. `whole` describes all items if these are only some of them."""
    entries, parts = [], []
    for body in texts:
        halves = item_words(body)
        entries.append(np.concatenate(halves))
        parts.append(tuple(half if len(half) else entries[-1] for half in halves))
    order = sorted((i for i, e in enumerate(entries) if len(e)), key=lambda i: len(entries[i]))
    if not order:
        return None
    sizes = np.array([len(entries[i]) for i in order], float)
    item = np.repeat(np.arange(len(order)), sizes.astype(int))
    words, code = np.unique(np.concatenate([entries[i] for i in order]), return_inverse=True)
    pairs, count = np.unique(code * len(order) + item, return_counts=True)
    code, item = pairs // len(order), pairs % len(order)
    held = np.bincount(code, minlength=len(words))
    whole = whole or Benchmark(len(order), sizes.mean(), words, held)
    held = whole.held[np.searchsorted(whole.words, words)]
    rarity = np.log1p((whole.items - held + 0.5) / (held + 0.5))
    weight = rarity[code] * count * (K1 + 1) / (count + K1 * (1 - B + B * (sizes / whole.mean_words)[item]))
    weight /= np.bincount(item, weight)[item]
    block_pairs, block_at, to = np.unique(code * len(order) + item // BLOCK_ITEMS, return_index=True, return_inverse=True)
    block_weight = np.zeros(len(block_pairs))
    np.maximum.at(block_weight, to, weight)
    most = np.zeros(len(words))
    np.maximum.at(most, code, weight)
    starts = np.arange(len(words) + 1)
    return Index(
        np.array([ids[i] for i in order]), words, np.searchsorted(code, starts), item, weight, most,
        np.searchsorted(block_pairs // len(order), starts), block_pairs % len(order), block_weight,
        np.append(block_at, len(code)), [parts[i] for i in order], int(sizes.max()))


def _expand(first: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posting positions of each code, and which code each belongs to."""
    count = first[codes + 1] - first[codes]
    owner = np.repeat(np.arange(len(codes)), count)
    skipped = np.cumsum(count) - count
    return np.arange(len(owner)) - skipped[owner] + first[codes][owner], owner


def _portions(index: Index, passage: np.ndarray, codes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of whole passages whose words have about SEARCHED postings together."""
    begins = np.flatnonzero(np.diff(passage, prepend=-1))
    postings = index.first[codes + 1] - index.first[codes]
    # A passage also needs one sum for each block.
    work = np.cumsum(np.add.reduceat(postings, begins) + len(index.ids) // BLOCK_ITEMS)
    cuts = begins[np.flatnonzero(np.diff(work // SEARCHED, prepend=-1))].tolist()
    return list(zip(cuts, [*cuts[1:], len(codes)], strict=True))


def search(index: Index, passage: np.ndarray, codes: np.ndarray, passages: int, threshold: float) -> list[tuple[int, int, float]]:
    """All (passage, item, score) above the threshold; `codes` are the passages' distinct indexed words, passage by passage."""
    bound = np.bincount(passage, index.most[codes], passages)
    alive = bound[passage] >= threshold
    passage, codes = passage[alive], codes[alive]
    found = []
    for begin, end in _portions(index, passage, codes) if len(codes) else []:
        found += _search_blocks(index, passage[begin:end], codes[begin:end], threshold)
    return found


def _search_blocks(index: Index, passage: np.ndarray, codes: np.ndarray, threshold: float) -> list[tuple[int, int, float]]:
    """Scores the items of those blocks alone whose largest weights reach the threshold."""
    numbers, local = np.unique(passage, return_inverse=True)
    n_blocks = len(index.ids) // BLOCK_ITEMS + 1
    entry, owner = _expand(index.block_first, codes)
    place = local[owner] * n_blocks + index.blocks[entry]
    reached = np.bincount(place, index.block_weights[entry])[place] >= threshold - 1e-9
    entry, owner = entry[reached], local[owner[reached]]
    at, of = _expand(index.block_at, entry)
    pairs, weights, items = owner[of] * len(index.ids) + index.items[at], index.weights[at], len(index.ids)
    # Sums for all pairs of passage and item are quicker than sorting, unless few of the pairs occur.
    if len(numbers) * items > 16 * len(pairs):
        known, pairs = np.unique(pairs, return_inverse=True)
    else:
        known = np.arange(len(numbers) * items)
    scores = np.bincount(pairs, weights, len(known))
    return [(int(numbers[known[k] // items]), int(known[k] % items), float(scores[k])) for k in np.flatnonzero(scores >= threshold)]


def contained_items(index: Index, hashes: np.ndarray, first: np.ndarray, threshold: float, overlap: float) -> list[tuple]:
    """(text, item_id, first word, score, question share, answer share) of the items that texts hold.

    Text i has the word hashes from first[i] to first[i + 1]. Passages are twice as long as
    the longest item and start every half, so each occurrence lies whole in one of them.
    """
    step = index.longest
    begins = [np.arange(a, max(b - step, a + 1), step) for a, b in zip(first[:-1], first[1:], strict=True)]
    owner, begin = np.repeat(np.arange(len(begins)), [len(b) for b in begins]), np.concatenate(begins)
    end = np.minimum(begin + 2 * step, first[owner + 1])
    code = np.minimum(np.searchsorted(index.words, hashes), len(index.words) - 1)
    known = np.flatnonzero(index.words[code] == hashes)
    low, high = np.searchsorted(known, begin), np.searchsorted(known, end)
    passage = np.repeat(np.arange(len(begin)), high - low)
    at = np.arange(len(passage)) + (low - np.cumsum(high - low) + (high - low))[passage]
    pairs = np.unique(passage * len(index.words) + code[known[at]])
    best: dict[tuple[int, int], tuple] = {}
    for p, item, score in search(index, pairs // len(index.words), pairs % len(index.words), len(begin), threshold):
        words = hashes[begin[p] : end[p]]
        shares = [held_share(part, words) for part in index.parts[item]]
        key = int(owner[p]), int(index.ids[item])
        if (key not in best or best[key][1] < score) and holds_item(index.parts[item], shares, words, overlap):
            best[key] = int(begin[p] - first[owner[p]]), score, *shares
    return [(*key, *value) for key, value in sorted(best.items())]


def _listed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's distinct words; the first row of an item also tells its length."""
    for batch in batches:
        for shard, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = np.concatenate(item_words(body))
            once = np.unique(words)
            sizes = np.where(np.arange(len(once)) == 0, len(words), 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(once), shard, np.int64)), pa.array(once.view(np.int64)), pa.array(sizes, pa.int64())],
                ["shard", "word", "n_words"])


def benchmark_matches(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    `docs` has doc_id and text, `items` item_id and text; other columns are ignored. Case
    and punctuation don't count. Returns doc_id, item_id, the first word of the passage,
    its score (1 if all the item's words occur) and the shares of the question and the
    answer in it. Texts and items that are NULL or have no words match nothing.
    """
    items = items.filter("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    shards = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARS
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    items = items.distinct().withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)))
    if shards > 1:
        listed = stored(items.select("shard", "text").mapInArrow(_listed_words, "shard long, word long, n_words long"), "item-words")
        held = stored(listed.groupBy("word").agg(F.count("*").alias("held")), "word-counts")
        count, total = listed.agg(F.count_if(F.col("n_words") > 0), F.sum("n_words")).first()
    found = docs.sparkSession.createDataFrame([], FOUND)
    for shard in range(shards):
        own, whole = F.col("shard") == shard, None
        if shards > 1 and count:
            known = held.join(listed.filter(own).select("word").distinct(), "word", "left_semi").collect()
            words, order = np.unique(np.array([r.word for r in known], np.int64).view(np.uint64), return_index=True)
            whole = Benchmark(count, total / count, words, np.array([r.held for r in known], np.int64)[order])
        rows = items.filter(own).collect()
        index = build_index([r.item_id for r in rows], [r.text for r in rows], whole)
        if index:
            found = found.union(_search_documents(docs, index, threshold, overlap))
    return found


def _search_documents(docs: DataFrame, index: Index, threshold: float, overlap: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, data, offsets in text.slices(batch.column(1)):
                words = text.find_words(data, offsets, text.PUNCTUATION)
                hashes = text.hash_spans(data, words.starts, words.ends)
                rows = contained_items(shared.value, hashes, words.first, threshold, overlap)
                ids = batch.column(0).take(pa.array([begin + r[0] for r in rows], pa.int64()))
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                columns = [pa.array([r[k + 1] for r in rows], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([ids, *columns], [c.split()[0] for c in FOUND.split(", ")])

    return docs.mapInArrow(find, FOUND)
