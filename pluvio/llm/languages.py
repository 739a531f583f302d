"""Language identification with unigram pieces, summed over every segmentation of a word.

The pieces are those of a fixed public vocabulary. Each language has a probability for
every piece, learned from labelled texts; a word's probability is the sum over all ways of
cutting it into pieces, which a forward pass over its bytes adds up for many words at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm import text
from pluvio.llm.frames import first_of_groups

#: Words are runs of ASCII letters and of bytes of other characters.
NOT_LETTERS = text.separators((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
#: Longest word, in bytes, that is scored together with others; longer runs are scored one by one.
SHARED_BYTES = 4096
#: Bytes after which a word's sums are scaled up again, long before they are too small for a float.
RESCALED_BYTES = 16
#: Labelled texts that the piece probabilities are learned from, for each language.
TRAINING_TEXTS = 1000
SMOOTHING = 0.1
UNDETERMINED = "und"
TABLE_BITS = 20
#: Words that are scored together, and how many sums they may hold for each language.
CHUNK_WORDS = 1 << 13
CHUNK_SUMS = 1 << 19
START_SEED = 0x5851F42D4C957F2D


@dataclass
class Model:
    """Languages, piece hashes, two tables from hash bits to piece, and a probability row per piece.

    The last row is zero and stands for spans that are no piece. `longest` is the bytes of the
    longest piece, not counting those of white space.
    """

    languages: list[str]
    hashes: np.ndarray
    tables: tuple[np.ndarray, np.ndarray]
    shifts: tuple[int, int]
    chances: np.ndarray
    longest: int


def _extend(hashes: np.ndarray | int, values: np.ndarray | int) -> np.ndarray | int:
    """Hashes of spans that are one byte longer."""
    return hashes * np.uint64(text.BASE) + values


def _piece_hash(start: bool, body: bytes) -> int:
    """Hash of a piece; pieces that begin a word differ from those inside one."""
    value = START_SEED if start else 0
    for byte in body:
        value = (value * text.BASE + int(text.BYTE_VALUES[byte])) % (1 << 64)
    return value


def build_model(pieces: list[str], counts: dict[str, Counter]) -> Model:
    """Probabilities from piece counts by language. Single bytes always count as pieces."""
    spans: dict[tuple[bool, bytes], int] = {(start, bytes([b])): -1 for start in (False, True) for b in range(256)}
    for number, piece in enumerate(pieces):
        body = piece.removeprefix(WORD_START).encode()
        if body:
            spans[piece.startswith(WORD_START), body] = number
    hashes, unique = np.unique(np.array([_piece_hash(*span) for span in spans], np.uint64), return_index=True)
    languages = sorted(counts)
    numbers = np.array(list(spans.values()))[unique]
    chances = np.array([[counts[lang][n] if n >= 0 else 0 for lang in languages] for n in numbers.tolist()], float) + SMOOTHING
    chances = np.concatenate([chances / chances.sum(0), np.zeros((1, len(languages)))])
    none, every = len(hashes), np.arange(len(hashes))
    first = np.full(1 << TABLE_BITS, none, np.int32)
    slots = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    first[slots] = every
    rest = every[first[slots] != every]
    for shift in range(64 - TABLE_BITS):
        slots = ((hashes[rest] >> np.uint64(shift)) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
        if len(np.unique(slots)) == len(slots):
            break
    else:
        raise ValueError("the vocabulary is too large for the piece table")
    second = np.full(1 << TABLE_BITS, none, np.int32)
    second[slots] = rest
    return Model(languages, np.append(hashes, np.uint64(0)), (first, second), (64 - TABLE_BITS, shift), chances,
                 max(len(body) for _, body in spans if WORD_START.encode() not in body))


def _find(model: Model, hashes: np.ndarray) -> np.ndarray:
    """Piece number of each span hash; the number of pieces where it is none."""
    low = np.uint64((1 << TABLE_BITS) - 1)
    first = model.tables[0][hashes >> np.uint64(model.shifts[0])]
    missed = np.flatnonzero(model.hashes[first] != hashes)
    second = model.tables[1][(hashes[missed] >> np.uint64(model.shifts[1])) & low]
    first[missed] = np.where(model.hashes[second] == hashes[missed], second, len(model.hashes) - 1)
    return first


def long_word_score(model: Model, word: np.ndarray) -> np.ndarray:
    """Log probability of one very long word in each language, over all segmentations.

    Only the sums that a piece can still start from are kept, so memory doesn't grow with the word.
    """
    reach, languages = model.longest, len(model.languages)
    values = text.BYTE_VALUES[word]
    sums = np.zeros((reach, languages))
    sums[-1] = 1
    scale = np.zeros(languages)
    for begin in range(0, len(word), SHARED_BYTES):
        end = min(begin + SHARED_BYTES, len(word))
        # chances[i, k] belongs to the piece of reach - k bytes that ends with byte begin + i.
        chances = np.zeros((end - begin, reach, languages))
        first = max(0, begin - reach + 1)
        hashes = np.zeros(end - first, np.uint64)
        if first == 0:
            hashes[0] = START_SEED
        for size in range(1, min(reach, end - first) + 1):
            hashes = _extend(hashes[: end - first - size + 1], values[first + size - 1 : end])
            skipped = max(0, begin - first - size + 1)
            chances[first + skipped + size - 1 - begin :, reach - size] = model.chances[_find(model, hashes[skipped:])]
        for i in range(end - begin):
            sums = np.concatenate([sums[1:], (sums * chances[i]).sum(0, keepdims=True)])
            if i % RESCALED_BYTES == 0:
                largest = sums.max(0)
                sums /= largest
                scale += np.log(largest)
    return np.log(sums[-1]) + scale


def word_scores(model: Model, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all segmentations."""
    scores = np.empty((len(starts), len(model.languages)))
    order = np.argsort(-lengths, kind="stable")
    at = int((lengths > SHARED_BYTES).sum())
    for word in order[:at]:
        scores[word] = long_word_score(model, data[starts[word] : starts[word] + lengths[word]])
    while at < len(order):
        chunk = order[at : at + min(CHUNK_WORDS, CHUNK_SUMS // int(lengths[order[at]]))]
        at += len(chunk)
        size, begin = lengths[chunk], starts[chunk]
        ways = np.zeros((int(size[0]) + 1, len(chunk), len(model.languages)))
        ways[0] = 1
        scale = np.zeros((len(chunk), len(model.languages)))
        for begun in range(int(size[0])):
            if begun and begun % RESCALED_BYTES == 0:
                n = int(np.searchsorted(-size, -begun))
                reached = ways[begun : begun + model.longest, :n]
                largest = reached.max(0)
                reached /= largest
                scale[:n] += np.log(largest)
            hashes = np.full(len(chunk), START_SEED if begun == 0 else 0, np.uint64)
            for end in range(begun + 1, min(begun + model.longest, int(size[0])) + 1):
                n = int(np.searchsorted(-size, -end, side="right"))
                hashes = _extend(hashes[:n], text.BYTE_VALUES[data[begin[:n] + end - 1]])
                ways[end, :n] += ways[begun, :n] * model.chances[_find(model, hashes)]
        scores[chunk] = np.log(ways[size, np.arange(len(chunk))]) + scale
    return scores


def text_languages(model: Model, column: pa.Array) -> Iterator[tuple[str, float]]:
    """The likeliest language of each text and its probability among the model's languages."""
    for begin, end, data, offsets in text.slices(column):
        words = text.find_words(data, offsets, NOT_LETTERS)
        _, one, word = np.unique(text.hash_spans(data, words.starts, words.ends), return_index=True, return_inverse=True)
        scores = word_scores(model, data, words.starts[one], (words.ends - words.starts)[one])
        sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(scores[word], axis=0)])
        for total in sums[words.first[1:]] - sums[words.first[:-1]]:
            best = int(total.argmax())
            yield model.languages[best], float(1 / np.exp(total - total[best]).sum())


def learn_languages(labelled: DataFrame, vocabulary: str, texts: int = TRAINING_TEXTS) -> Model | None:
    """Learns piece probabilities from rows with doc_id, text and lang; None if none are usable.

    At most `texts` texts of each language are read, chosen by a hash of their doc_id.
    `vocabulary` is a local SentencePiece model, whose own segmentation counts the pieces.
    """
    import sentencepiece

    with open(vocabulary, "rb") as file:
        proto = labelled.sparkSession.sparkContext.broadcast(file.read())
    coder = sentencepiece.SentencePieceProcessor(model_proto=proto.value)
    pieces = [coder.id_to_piece(i) for i in range(coder.get_piece_size())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, counts = sentencepiece.SentencePieceProcessor(model_proto=proto.value), Counter()
        for batch in batches:
            for lang, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts.update((lang, piece) for piece in coder.encode(body))
        rows = pa.table({"lang": [k[0] for k in counts], "piece": pa.array([k[1] for k in counts], pa.int32()),
                         "n": pa.array(counts.values(), pa.int64())}, pa.schema({"lang": pa.string(), "piece": pa.int32(), "n": pa.int64()}))
        yield from rows.to_batches()

    usable = labelled.filter("lang IS NOT NULL AND trim(text) != ''")
    chosen = first_of_groups(usable.select("doc_id", "lang"), ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")], texts, "nth").select("doc_id", "lang").distinct()
    sample = usable.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("lang", F.lower("text").alias("text"))
    counts: dict[str, Counter] = {}
    for row in sample.mapInArrow(count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect():
        counts.setdefault(row.lang, Counter())[row.piece] = row.n
    return build_model(pieces, counts) if counts else None


def has_letters(column: str) -> Column:
    """Whether a text holds a letter; false for NULL."""
    return F.coalesce(F.regexp_like(column, F.lit(r"\p{L}")), F.lit(False))


def identify_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred and score, the language's probability.

    Texts that are NULL or hold no letter are `und` with score 0, and so is every text if
    there is no model. Only text decides; other columns are ignored.
    """
    docs = docs.select("doc_id", F.when(has_letters("text"), F.lower("text")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(1).is_valid().to_pylist()
            found = text_languages(shared.value, batch.column(1)) if shared.value else ((UNDETERMINED, 0.0) for _ in known)
            rows = [x if ok else (UNDETERMINED, 0.0) for x, ok in zip(found, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")
