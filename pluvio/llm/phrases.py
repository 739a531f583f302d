"""Phrases of two and three words that occur together more often than their parts suggest.

Words are counted first, since no phrase can hold a rare one. Each task then turns its share of
the texts into count automata, one for each range of two-word prefixes. The automata of a range meet in one task, which unites them and keeps the frequent
sequences. The counts of a phrase's parts then come from composing the phrases with the
automaton of the range that their last two words belong to, and from the counts of single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm import text, transducers
from pluvio.llm.bitmaps import marked, shared_bitmap
from pluvio.llm.frames import first_of_groups
from pluvio.sources.sinks import stored

#: Characters that no phrase reaches across, and those that end a word.
PIECE_ENDS = text.separators(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
WORD_ENDS = PIECE_ENDS | text.separators((0x20, 0x20), (0x09, 0x09))
#: Words that a task counts in memory before it passes its automata on.
SHARD_WORDS = 1 << 21
#: Bytes of text whose words are counted at once.
COUNTED_BYTES = 1 << 23
#: Prefix ranges for each shuffle partition. A range's automata must fit in a task's memory.
RANGES = 4
MIN_COUNT = 10
#: A phrase is dropped if a longer one accounts for so many hundredths of its occurrences.
INSIDE_PERCENT = 50
UNDETERMINED = "und"

WORDS = "lang string, label long, word binary, n long"
AUTOMATON = "lang string, place int, automaton binary"
ASKED = "lang string, place int, w1 long, w2 long, w3 long, a long, l long"
FOUND = "lang string, w1 long, w2 long, w3 long, a long, l long, r long"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[text.Words, np.ndarray, np.ndarray]:
    """Words of several texts, their labels, and the number of the text that each is in."""
    words = text.find_words(data, offsets, WORD_ENDS)
    labels = np.maximum(text.hash_spans(data, words.starts, words.ends), np.uint64(1))
    return words, labels, np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each few megabytes of text, with their counts by language."""
    for batch in batches:
        names, lang = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        for begin, end, data, offsets in text.slices(batch.column("text"), COUNTED_BYTES):
            words, labels, row = _words(data, offsets)
            body = data.tobytes()
            for k in np.unique(lang[begin:end]).tolist():
                own = np.flatnonzero(lang[begin:end][row] == k)
                found, one, n = np.unique(labels[own], return_index=True, return_counts=True)
                spans = zip(words.starts[own[one]].tolist(), words.ends[own[one]].tolist(), strict=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([str(names[k])] * len(found), pa.string()), pa.array(found.view(np.int64)),
                    pa.array([body[i:j].lower() for i, j in spans], pa.binary()), pa.array(n)], _names(WORDS))


def _shards(frequent: Broadcast, ranges: int):
    """Turns texts into count automata, one for each language and prefix range of some million words."""
    def automata(labels: np.ndarray, follows: np.ndarray, langs: np.ndarray) -> Iterator[pa.RecordBatch]:
        labels, first = np.unique(np.concatenate([[transducers.END], labels]), return_inverse=True)
        first = first[1:]
        second, third = np.zeros_like(first), np.zeros_like(first)
        second[:-1] = np.where(follows[:-1], first[1:], 0)
        third[:-1] = np.where(second[:-1] > 0, second[1:], 0)
        for lang in np.unique(langs).tolist():
            own = np.flatnonzero((langs == lang) & (first > 0) & (second > 0))
            built = transducers.build(labels, first[own], second[own], third[own], np.ones(len(own), np.int64), ranges)
            for some in batched(built, 64):
                yield lang, [place for place, _ in some], [transducers.dump(x) for _, x in some]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        held: list[tuple[np.ndarray, ...]] = []

        def passed_on() -> Iterator[pa.RecordBatch]:
            names = list(numbers)
            for lang, places, bodies in automata(*map(np.concatenate, zip(*held, strict=True))):
                yield pa.RecordBatch.from_arrays([pa.array([names[lang]] * len(places)), pa.array(places, pa.int32()), pa.array(bodies, pa.binary())], _names(AUTOMATON))
            held.clear()

        for batch in batches:
            langs = np.array([numbers.setdefault(x, len(numbers)) for x in batch.column("lang").to_pylist()], np.int32)
            for begin, end, data, offsets in text.slices(batch.column("text")):
                words, labels, row = _words(data, offsets)
                labels[~marked(frequent.value, labels)] = transducers.END
                piece = np.cumsum(PIECE_ENDS[data])[words.starts]
                follows = np.zeros(len(row), bool)
                follows[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
                held.append((labels, follows, langs[begin:end][row]))
                if sum(len(x[0]) for x in held) >= SHARD_WORDS:
                    yield from passed_on()
        if held:
            yield from passed_on()
    return shards


def _frequent(least: int):
    def frequent(key: tuple, table: pa.Table) -> pa.Table:
        """The united automaton of a range, without sequences of two or three words that are rare."""
        common = transducers.without_rare(transducers.union([transducers.load(x.as_py()) for x in table["automaton"]]), least)
        return pa.table([pa.array([x], kind) for x, kind in (
            (key[0].as_py(), pa.string()), (key[1].as_py(), pa.int32()), (common and transducers.dump(common), pa.binary()))], _names(AUTOMATON))
    return frequent


def _asked(ranges: int):
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Three-word sequences, sent to the range that knows their last two words."""
        for batch in batches:
            for lang, body in zip(batch.column("lang").to_pylist(), batch.column("automaton"), strict=True):
                own = transducers.load(body.as_py())
                real = own.labels[own.third] != transducers.END
                prefix = own.prefix_of_arc()[real]
                first, second, third = own.labels[own.first[prefix]], own.labels[own.second[prefix]], own.labels[own.third[real]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(first), pa.string()), pa.array(transducers.prefix_range(second, third, ranges).astype(np.int32)),
                    *(pa.array(x.view(np.int64)) for x in (first, second, third)),
                    pa.array(own.weight[real]), pa.array(own.prefix_weights()[prefix])], _names(ASKED))
    return asked


def _composed(key: tuple, asked: pa.Table, known: pa.Table) -> pa.Table:
    """Phrases of a range: its pairs, and the asked sequences with the count of their last two words."""
    own = transducers.load(known["automaton"][0].as_py())
    pairs = own.prefix_weights()
    second, third, a = asked["w2"].to_numpy().view(np.uint64), asked["w3"].to_numpy().view(np.uint64), asked["a"].to_numpy()
    rest = transducers.compose(own, second, third)
    longest = np.zeros(len(pairs), np.int64)
    np.maximum.at(longest, rest, a)
    np.maximum.at(longest, own.prefix_of_arc(), np.where(own.labels[own.third] == transducers.END, 0, own.weight))
    kept = np.flatnonzero(100 * longest < INSIDE_PERCENT * pairs)
    none = pa.nulls(len(kept), pa.int64())
    return pa.concat_tables([
        pa.table([asked["lang"], asked["w1"], asked["w2"], asked["w3"], asked["a"], asked["l"], pa.array(pairs[rest])], _names(FOUND)),
        pa.table([pa.array([key[0].as_py()] * len(kept), pa.string()), pa.array(own.labels[own.first[kept]].view(np.int64)),
                  pa.array(own.labels[own.second[kept]].view(np.int64)), none, pa.array(pairs[kept]), none, none], _names(FOUND)),
    ])


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a² / (left right)), exact for counts below 10^15."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1000000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, top: int = 2000, least: int = MIN_COUNT) -> DataFrame:
    """The `top` phrases of each language by how much more often they occur than their parts suggest.

    `docs` has text and lang; other columns are ignored. A-Z count as small letters, words end
    at spaces and tabs, phrases at punctuation and line ends. Every occurrence in every row
    counts, repeated rows included; a NULL lang is `und`, and a NULL text has no words. A
    phrase occurs at least `least` times. Its score is a² / (l r) in millionths, for the cut
    into two parts, occurring l and r times, that gives the lowest score. Phrases that mostly
    occur inside a longer one are left out. Returns lang, rank, phrase, a, l, r, n (all words
    of the language) and score; ties go to the larger a, then to the first phrase in byte order.
    """
    ranges = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    words = stored(
        docs.mapInArrow(_count_words, WORDS).groupBy("lang", "label", "word").agg(F.sum("n").alias("f"))
        .withColumn("word", F.col("word").cast("string")), "words")
    frequent = shared_bitmap(words.filter(F.col("f") >= least), "label")
    automata = stored(
        docs.mapInArrow(_shards(frequent, ranges), AUTOMATON).groupBy("lang", "place")
        .applyInArrow(_frequent(least), AUTOMATON).filter("automaton IS NOT NULL"), "automata")
    asked = automata.mapInArrow(_asked(ranges), ASKED)
    found = asked.groupBy("lang", "place").cogroup(automata.groupBy("lang", "place")).applyInArrow(_composed, FOUND)
    for k in (1, 2, 3):
        known = words.filter(F.col("f") >= least).select("lang", F.col("label").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("f").alias(f"f{k}"))
        found = found.join(known, ["lang", f"w{k}"], "left")
    a, three = F.col("a"), F.col("w3").isNotNull()

    def parts(k: int, left: str, right: Column) -> Column:
        return F.struct(_score(a, F.col(left), right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), right.alias("r"))

    one = parts(1, "f1", F.when(three, F.col("r")).otherwise(F.col("f2")))
    best = F.when(three, F.least(one, parts(2, "l", F.col("f3")))).otherwise(one)
    scored = found.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", best.alias("best")).select(
        "lang", "phrase", "a", "best.l", "best.r", "best.score")
    ranked = first_of_groups(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
