"""Token, filter and phrase counts against plain Python versions."""

import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pluvio.llm import filter_audit, phrases, token_counts, transducers


def test_token_counts_equal_whole_encodings(documents, odd_docs, no_docs, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    coder = Tokenizer.from_file(path)
    for docs in (documents, odd_docs):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        expected = {i: (len(t.encode()), len(coder.encode(t, add_special_tokens=False))) for i, t in texts.items()}
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.with_token_counts(docs, path).collect()} == expected
    assert token_counts.with_token_counts(no_docs, path).count() == 0


def test_pieces_end_where_tokens_do(vocabularies, monkeypatch):
    """Made-up texts with unusual spaces, contractions, a special token and no spaces at all."""
    coder = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    texts = [" a  b ", "x \u00a0y\u3000 z", "it 's <|endoftext|> <|endo ftext|>", "\x1c a\x1f b", "\u4e2d\u6587\u5b57\u3002" * 900, "1 2\n 3\t 4", "don't, can 't"]
    monkeypatch.setattr(token_counts, "LONG_PIECE", 50)
    assert list(token_counts.count_tokens(coder, pa.array(texts), {})) == [len(coder.encode(t, add_special_tokens=False)) for t in texts]


def audited(rows, labels):
    """Every order of the filters applied one document after another."""
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    out, all_removed = defaultdict(lambda: [0] * 6), Counter()
    for doc_id, text, source in rows:
        text, part = text or "", source or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc_id}
        quality, toxic = labels.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                removed, redundant = fails[letter] and not gone, fails[letter] and gone
                gone = gone or fails[letter]
                only = fails[letter] and sum(fails.values()) == 1
                for k, x in enumerate((not gone, removed, redundant, only, removed and quality == 1, removed and toxic == 1)):
                    out[part, order, step][k] += x
                all_removed[part, letter] += removed
    return {(part, order, step): (*x, all_removed[part, order[step - 1]]) for (part, order, step), x in out.items()}


def test_filter_audit_takes_back_copies_that_came_first(spark, tmp_path):
    """Larger doc_ids arrive first, so later files turn counted documents into copies."""
    long = " ".join(f"w{i}" for i in range(210))
    files = [
        [(9, long, "a"), (8, "SHOUT #1", "b"), (7, long, "b"), (6, None, None)],
        [(5, long, "a"), (5, long, "a"), (4, "SHOUT #1", "a"), (3, "x " * 300, "b")],
        [(2, long, "b"), (1, "", "a"), (10, long, None)],
    ]
    labels = {9: (1, 0), 7: (0, 1), 5: (1, 1), 2: (1, 0), 4: (None, 1)}
    kind = "doc_id long, text string, source string"
    docs = str(tmp_path / "docs")
    for rows in files:
        spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(docs)
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    stream = spark.readStream.schema(kind).option("maxFilesPerTrigger", 1).parquet(docs)
    counters = str(tmp_path / "counters")
    query = filter_audit.start_audit(stream, marks, counters, str(tmp_path / "state"), buckets=3)
    query.awaitTermination()
    changes = spark.read.schema(filter_audit.COUNTERS).parquet(counters)
    assert changes.filter("n < 0").count() > 0
    found = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in filter_audit.audit_orders(changes).collect()}
    assert found == audited([r for rows in files for r in rows], labels)


def mined(rows, top, least):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(zip(*(words[i:] for i in range(k)), strict=False))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


def test_phrases_equal_plain_counts(spark, documents, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 20_000)
    rows = [(r.text, r.lang) for r in documents.collect()] + [("New york, new  york! NEW york state", None)] * 12 + [(None, "en"), ("a a a a", "x"), ("", "x")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = phrases.collocations(docs, top=300).collect()
    assert {tuple(r) for r in found} == mined(rows, 300, 10)
    assert len(found) > 600 and any(r.lang == "und" for r in found)
    assert phrases.collocations(no_docs).count() == 0
    assert {r.phrase for r in phrases.collocations(odd_docs).collect()} == {"word word word"}


def test_united_automata_add_up():
    labels = np.array([0, 10, 20, 30], np.uint64)
    one = next(transducers.build(labels, *(np.array(x) for x in ([1, 1, 2], [2, 2, 3], [3, 0, 0], [4, 1, 2]))))[1]
    both = transducers.load(transducers.dump(transducers.union([one, one])))
    assert both.prefix_weights().tolist() == [10, 4] and both.weight.tolist() == [2, 8, 4]
    assert transducers.compose(both, labels[[2]], labels[[3]]).tolist() == [1]
    common = transducers.without_rare(both, 8)
    assert common.prefix_weights().tolist() == [10] and common.labels[common.third].tolist() == [0, 30]
    assert transducers.without_rare(both, 11) is None
