"""Near copies against every pair of shingle sets, and links against a plain graph search."""

import random
import re

import numpy as np

from pluvio.llm import fingerprints, near_duplicates
from pluvio.llm.bitmaps import may_hold, shared_bitmap
from pluvio.llm.components import connected_components


def shingle_set(body):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def brute_groups(rows, percent):
    sets = {i: shingle_set(t) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in smallest_reachable(ids, links).items()}


def edited_copies(seed):
    """Families of made-up texts whose members differ in a few words."""
    pick, rows = random.Random(seed), []
    for _ in range(12):
        words = [f"w{pick.randrange(400)}" for _ in range(pick.choice([3, 40, 150]))]
        for _ in range(pick.choice([1, 2, 9])):
            changed = [f"new{pick.random()}" if pick.random() < 0.012 else w for w in words]
            rows.append((" " * pick.randrange(1, 3)).join(changed))
    pick.shuffle(rows)
    return list(enumerate(rows))


def groups_of(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_groups_equal_all_pairs(spark):
    for seed, percent in ((1, 85), (2, 80)):
        rows = edited_copies(seed)
        found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent)
        assert groups_of(found) == brute_groups(rows, percent)


def test_groups_of_odd_texts(odd_docs, no_docs, odd_texts):
    found = near_duplicates.near_duplicate_groups(odd_docs)
    assert groups_of(found) == brute_groups(enumerate(odd_texts), 80)
    assert {r.doc_id for r in found.collect() if not r.kept} == {9}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_blocks_of_a_large_group_keep_its_links(spark, monkeypatch):
    rows = edited_copies(3)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 150)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 85)
    assert groups_of(found) == brute_groups(rows, 85)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 200), (150, 201), (130, 150)]
    found = connected_components(spark.createDataFrame(links, "low long, high long"))
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in expected.items() if n != c}
    assert connected_components(spark.createDataFrame([], "low long, high long")).count() == 0


def test_fingerprints_estimate_overlap(spark):
    words = [f"w{i}" for i in range(900)]
    bodies = [" ".join(words[:600]), " ".join(words[200:800]), " ".join(words[:600]).upper(), None, ""]
    df = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string")
    df = fingerprints.with_signature(df)
    found = {r.doc_id: r.fingerprint for r in df.collect()}
    assert found[0] == found[2] and found[3] == found[4] != found[0]
    one, other = (np.array(re.findall("....", found[i])) for i in (0, 1))
    assert abs((one == other).mean() - 0.5) < 0.15
    row = df.filter("doc_id = 0").select(fingerprints.likeness(df.fingerprint, df.fingerprint).alias("x")).first()
    assert row.x == 1


def test_near_copies_are_the_groups_of_two_or_more(spark, odd_docs):
    rows = edited_copies(4)
    expected = {i: c for i, (n, c) in brute_groups(rows, 80).items()}
    sizes = list(expected.values())
    found = fingerprints.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in found.collect()} == {i: c for i, c in expected.items() if sizes.count(c) > 1}
    assert {(r.doc_id, r.group_id) for r in fingerprints.near_copies(odd_docs).collect()} == {(8, 8), (9, 8)}


def test_near_copies_compare_every_text_of_a_fingerprint(spark):
    """The first two texts share a fingerprint; only the second is close enough to the third."""
    words = [f"w{i}" for i in range(2005)]
    docs = spark.createDataFrame([(k, " ".join(words[:n])) for k, n in enumerate((2005, 2004, 1604))], "doc_id long, text string")
    marks = {r.doc_id: r.fingerprint for r in fingerprints.with_signature(docs).collect()}
    assert marks[0] == marks[1] != marks[2]
    assert {(r.doc_id, r.group_id) for r in fingerprints.near_copies(docs).collect()} == {(0, 0), (1, 0), (2, 0)}


def test_rows_without_a_partner_are_left_out_before_a_join(spark):
    big = (1 << 62) + 3
    wanted = spark.createDataFrame([(-5,), (7,), (7,), (big,)], "id long")
    rows = spark.createDataFrame([(k,) for k in (-5, -4, 0, 7, 7, big)], "id long")
    for few, kept in ((wanted, [-5, 7, 7, big]), (wanted.filter("id = 0"), [])):
        assert sorted(r.id for r in rows.filter(may_hold(shared_bitmap(few, "id"), "id")).collect()) == kept


def test_repeated_and_empty_documents_keep_their_groups(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(4, text), (4, text), (2, text + " end"), (9, text), (5, None), (6, ""), (7, "nothing like the others in this text")]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).distinct().collect()
    assert {r.doc_id: (r.component_id, r.kept) for r in found} == {
        2: (2, True), 4: (2, False), 9: (2, False), 5: (5, True), 6: (6, True), 7: (7, True)}
