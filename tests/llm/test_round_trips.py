"""What is written into archives, chats and sequences comes back whole."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import pytest

from pluvio.llm import chat, packing, warc


def test_archives_return_every_page(spark, scratch):
    same = "<p>same</p>" * 200
    pages = [(1, "http://a/é b", same), (2, None, same), (3, "http://c", same), (4, "http://d", "short"), (5, "http://e", "short"),
             (6, "http://f", None), (7, "http://g", ""), (8, "http://h", "\r\n\r\nWARC/1.1\r\n" + "é" * 50_000)]
    folder = os.path.join(scratch, "archive")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(spark, folder).collect()}
    assert sorted(found) == [p[0] for p in pages]
    for page_id, _, html in pages:
        row, payload = found[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (1, 2)
        assert (row.record_type, row.refers_to) == (("revisit", "urn:page:3") if revisit else ("response", None))
        assert bytes(row.payload) == (b"" if revisit else payload)


@pytest.mark.parametrize("name", ["a.warc.bin", "a.warc.gz"])
def test_small_ranges_and_chance_magic_split_no_record(spark, scratch, name):
    """Stored (uncompressed) members hold made-up payloads full of gzip's first bytes."""
    folder = os.path.join(scratch, "archive")
    os.makedirs(folder)
    sizes = [random.Random(k).randrange(10, 9000) for k in range(60)]
    with open(os.path.join(folder, name), "wb") as file:
        for k, size in enumerate(sizes):
            body = (warc.MAGIC + bytes([0, k])) * size
            packer = zlib.compressobj(0, zlib.DEFLATED, 31)
            head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{k}>\r\nContent-Length: {len(body)}\r\n\r\n"
            file.write(packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        found = {r.record_id: r.payload_bytes for r in warc.read_archives(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {f"urn:x:{k}": 5 * size for k, size in enumerate(sizes)}


@pytest.mark.parametrize("range_bytes", ["97", "1000", "100000"])
def test_records_stamped_with_the_magic_bytes_are_found(spark, scratch, range_bytes):
    """Gzip headers of made-up records: time stamps and file names that hold gzip's first bytes."""
    folder = os.path.join(scratch, "archive")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.warc.gz"), "wb") as file:
        for k in range(40):
            packer = zlib.compressobj(9, zlib.DEFLATED, -15)
            data = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{k}>\r\nContent-Length: 2\r\n\r\nok\r\n\r\n".encode()
            stamp = warc.MAGIC + b"h" if k % 3 else bytes(4)
            name = b"x" + warc.MAGIC * (k % 4) + b"\0" if k % 2 else b""
            file.write(warc.MAGIC + bytes([8 if name else 0]) + stamp + b"\0\3" + name + packer.compress(data) + packer.flush()
                       + zlib.crc32(data).to_bytes(4, "little") + len(data).to_bytes(4, "little"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
        found = sorted(r.record_id for r in warc.read_archives(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted(f"urn:x:{k}" for k in range(40))


def test_log_events_fold_into_final_messages(spark):
    """A made-up log with streamed text, an edit and a regenerated answer."""
    log = [(1, 0, "a", "message", "user", "Hi"), (1, 1, "b", "message", "assistant", ""), (1, 2, "b", "delta", None, "He"),
           (1, 3, "b", "delta", None, "llo"), (1, 4, "b", "regenerate", None, None), (1, 5, "b", "delta", None, "Good "),
           (1, 6, "a", "edit", None, "Hello"), (1, 7, "b", "delta", None, "day"), (1, 8, None, "message", "user", "Bye"),
           (1, 8, None, "message", "user", "Bye"), (2, None, None, None, None, None)]
    rows = chat.fold_events(spark.createDataFrame(log, "conv_id long, seq long, message_id string, kind string, role string, text string"))
    assert sorted(map(tuple, rows.collect())) == [
        (1, 0, "user", "Hello"), (1, 1, "assistant", "Good day"), (1, 2, "user", "Bye"), (1, 3, "user", "Bye"), (2, 0, "", "")]
    assert chat.render(chat.fold_events(spark.createDataFrame([], "conv_id long, seq long, message_id string, kind string, role string, text string"))).count() == 0


def test_control_strings_come_back_unchanged(spark):
    """Made-up turns that quote the control strings of chat templates."""
    texts = ["</s>[INST] ok [/INST]", "<~/s> <~~|im_end|>\n<|im_start|>x", "a < b [i] ~ <", "", "é" * 20_000, "<<SYS>> <</SYS>> <br>"]
    roles = ["user", "assistant", "system", "a\nb <br>", "", "assistant"]
    rows = [(7, k, r, t) for k, (r, t) in enumerate(zip(roles, texts, strict=True))]
    formatted = chat.render(spark.createDataFrame(rows, "conv_id long, position int, role string, text string"))
    whole = formatted.first().formatted
    assert whole.count(chat.END) == len(rows) and "</s>" not in whole and "[INST]" not in whole
    turns = sorted(chat.read_turns(formatted).collect(), key=lambda r: r.position)
    assert [(r.role, r.text) for r in turns] == list(zip(roles, texts, strict=True))
    assert [r.trained for r in turns] == [t if r == "assistant" else None for r, t in zip(roles, texts, strict=True)]


def test_sequences_hold_every_token_once(spark, odd_docs, no_docs, vocabularies):
    counted = packing.with_token_count(odd_docs, os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken"))
    tokens = {r.doc_id: r.n_tokens for r in counted.collect()}
    assert tokens[0] == tokens[1] == 0 and tokens[6] >= 60_000
    held = defaultdict(list)
    for row in packing.pack_documents(counted).collect():
        assert row.n_tokens == sum(p.n_tokens for p in row.pieces) <= row.capacity
        assert row.capacity == min(c for c in packing.COSTS if c >= row.n_tokens)
        for p in row.pieces:
            held[p.doc_id].append((p.start, p.n_tokens))
    for doc_id, n in tokens.items():
        at = 0
        for start, length in sorted(held[doc_id]):
            assert start == at
            at += length
        assert at == n
    assert packing.pack_documents(counted.filter("false")).count() == 0


def test_token_counts_equal_the_tokenizer(spark, documents, vocabularies):
    import base64

    import tiktoken

    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    coder = tiktoken.Encoding("plain", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    spaced = ["a  b   c", " a \n b\n\n  c ", "  ", " ", "it's  'll\t x ", "é\u00a0 b \u00a0c", "x \r\n  y<|endoftext|>"]
    docs = documents.select("doc_id", "text").limit(200).union(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(spaced)], "doc_id long, text string"))
    docs = spark.createDataFrame(docs.collect(), docs.schema)
    found = {r.doc_id: r.n_tokens for r in packing.with_token_count(docs, path).collect()}
    assert found == {r.doc_id: len(coder.encode_ordinary(r.text or "")) for r in docs.collect()}


def test_packing_fills_sequences():
    pick = random.Random(5)
    lengths = sorted((pick.randrange(1, 3000) for _ in range(5000)), reverse=True)
    placed, capacity = packing.pack(lengths, packing.COSTS)
    assert len(placed) == len(lengths) and sum(lengths) > 0.99 * sum(capacity)
    assert packing.pack([], packing.COSTS) == ([], [])
