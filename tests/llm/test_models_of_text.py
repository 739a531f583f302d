"""Language and quality models: held-out accuracy, and exact sums over segmentations."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from pluvio.llm import languages, quality


def test_word_chance_sums_all_segmentations():
    model = languages.build_model(["\N{LOWER ONE EIGHTH BLOCK}ab", "b", "bc", "c", "abc"], {"x": Counter({0: 5, 1: 3, 2: 2, 4: 9}), "y": Counter({3: 4})})

    def chance(start, body, lang):
        at = languages._find(model, np.array([languages._piece_hash(start, body)], np.uint64))[0]
        return model.chances[at, lang]

    def total(word, lang, start=True):
        return 1 if not word else sum(chance(start, word[:k], lang) * total(word[k:], lang, False) for k in range(1, len(word) + 1))

    data = np.frombuffer(b"abcbabc", np.uint8)
    scores = languages.word_scores(model, data, np.array([0, 3]), np.array([3, 4]))
    for row, word in zip(scores, (b"abc", b"babc"), strict=True):
        assert all(math.isclose(row[lang], math.log(total(word, lang))) for lang in (0, 1))


def test_long_runs_sum_all_segmentations(monkeypatch):
    start = "\N{LOWER ONE EIGHTH BLOCK}"
    model = languages.build_model([f"{start}ab", "ba", "abba", "b"], {"x": Counter({0: 5, 1: 300, 2: 2}), "y": Counter({3: 400})})
    word = ("abbabba" * 72)[:500].encode()
    sums = [np.ones(2)] + [np.zeros(2)] * len(word)
    for end in range(1, len(word) + 1):
        for begin in range(max(0, end - model.longest), end):
            at = languages._find(model, np.array([languages._piece_hash(begin == 0, word[begin:end])], np.uint64))[0]
            sums[end] = sums[end] + sums[begin] * model.chances[at] * 4.0 ** (end - begin)
    expected = np.log(sums[-1]) - len(word) * math.log(4)
    data, places = np.frombuffer(word, np.uint8), (np.array([0]), np.array([len(word)]))
    assert np.allclose(languages.word_scores(model, data, *places), expected)
    monkeypatch.setattr(languages, "SHARED_BYTES", 90)
    assert np.allclose(languages.word_scores(model, data, *places), expected)


def test_long_runs_without_pieces_leave_every_score_finite():
    """Made-up texts: a long run of an emoji that no piece holds, before texts of known words."""
    start = "\N{LOWER ONE EIGHTH BLOCK}"
    model = languages.build_model([f"{start}one", f"{start}uno"], {"en": Counter({0: 1_000_000}), "es": Counter({1: 1_000_000})})
    texts = ["\N{SMILING FACE WITH TEAR}" * 12, "uno uno", "one one", "\N{SMILING FACE WITH TEAR}" * 500 + " uno", "uno"]
    found = list(languages.text_languages(model, pa.array(texts)))
    assert [lang for lang, _ in found][1:] == ["es", "en", "es", "es"]
    assert all(0 < score <= 1 for _, score in found)


def test_pieces_of_any_length_count():
    start = "\N{LOWER ONE EIGHTH BLOCK}"
    model = languages.build_model([f"{start}university", f"{start}университе"], {"a": Counter({0: 10}), "b": Counter({1: 10})})
    assert [lang for lang, _ in languages.text_languages(model, pa.array(["university", "университет"]))] == ["a", "b"]
    assert all(score > 0.99 for _, score in languages.text_languages(model, pa.array(["university", "университет"])))


def test_languages_of_held_out_texts(documents, odd_docs, no_docs, vocabularies):
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    held_out = F.pmod("doc_id", F.lit(4)) == 2
    model = languages.learn_languages(documents.filter(~held_out), path)
    found = documents.join(languages.identify_languages(documents, model), "doc_id").filter(held_out & F.col("lang").isNotNull())
    assert found.filter("lang = lang_pred").count() > 0.97 * found.count()
    odd = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify_languages(odd_docs, model).collect()}
    assert [i for i, (lang, _) in odd.items() if lang == "und"] == [0, 1, 2, 3]
    assert all(0 <= score <= 1 for _, score in odd.values())
    assert languages.learn_languages(no_docs, path) is None
    assert {r.lang_pred for r in languages.identify_languages(odd_docs, None).collect()} == {"und"}


def test_texts_without_letters_are_dropped_without_labels(spark, odd_docs):
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, odd_docs, "").collect()) == [4, 5, 6, 7, 8, 9]


def test_quality_of_held_out_texts(spark, documents, odd_docs, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held_out = F.pmod("doc_id", F.lit(3)) == 1
    weights = quality.learn_quality(labels.filter(~held_out), docs)
    found = quality.score_quality(docs, weights).join(labels.filter(held_out), "doc_id").select("quality", "score").collect()
    good, bad = ([r.score for r in found if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([(r.score >= 0.5) == r.quality for r in found]) > 0.93
    scores = {r.doc_id: r.score for r in quality.score_quality(odd_docs, weights).collect()}
    assert len(scores) == 10 and all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[1] == scores[2]
    assert not quality.learn_quality(labels.filter("false"), docs).any()
