"""Exact, near and passage deduplication against brute force on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from paxdemand.llm import repeats
from paxdemand.llm.components import connected_components
from paxdemand.llm.exact_dedup import bucket_directory, bucket_of, drop_copies, exact_duplicates
from paxdemand.llm.repeats import remove_repeats, repeated_strings
from paxdemand.llm.shared import staged
from paxdemand.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_links, simhash

ODD = [(1, None), (2, ""), (3, "a  b"), (4, "a\tb"), (5, "a b "), (6, "a b"), (7, "é b"), (7, "é b"), (8, " "), (9, " ")]


def test_exact_duplicates_match_brute_force(table):
    rows = {(r.doc_id, r.text_sha256): r for r in exact_duplicates(table(ODD), bucket_rows=2).collect()}
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in ODD]
    for doc, text in plain:
        same = [i for i, t in plain if t == text]
        row = rows[doc, hashlib.sha256(text.encode()).hexdigest()]
        assert (row.keep_id, row.group_size, row.kept) == (min(same), len(same), doc == min(same))
    assert exact_duplicates(table([])).isEmpty()


def test_bucket_owners_tell_colliding_texts_apart(table):
    """With only four keys for all texts, equal bytes alone make a group; each bucket owns its range of keys."""
    rows = [(i, f"text {i % 37}") for i in range(300)] + [(None, "text 1")] * 2
    few = F.shiftleft(F.pmod(F.xxhash64("body"), F.lit(4)), 62)
    found = exact_duplicates(table(rows), bucket_rows=1, key=few).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found if r.doc_id is not None} == {
        (i, i % 37, len(range(i % 37, 300, 37)) + 2 * (i % 37 == 1)) for i in range(300)
    }
    assert len(found) == 302 and all(r.keep_id == 1 for r in found if r.doc_id is None)
    directory = bucket_directory({0: 9, 1: 1, 2: 9, 3: 9}, bucket_rows=9, max_depth=2)
    owners = table([(i, None) for i in range(4)]).select(bucket_of(F.shiftleft("doc_id", 62), directory)).collect()
    assert [r[0] for r in owners] == directory == [0, 1, 2, 3]


def test_directory_splits_only_overfull_buckets():
    directory = bucket_directory({0: 5, 1: 5, 2: 1, 3: 1}, bucket_rows=6, max_depth=2)
    assert directory == [0, 1, 2, 2]
    assert bucket_directory({}, 10) == [0]
    assert bucket_directory({0: 99}, 10, max_depth=2) == [0, 1, 2, 2]  # one key can't be split further


def test_drops_keep_every_column_and_rows_without_id(table):
    docs = table([*ODD, (None, "a b")])
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted([(0, "a b"), (1, None), (3, "a  b"), (5, "a b "), (7, "é b"), (8, " "), (9, " ")])
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {None, 1, 3, 7, 8}


def brute_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups_match_brute_force(table):
    draw = random.Random(3)
    base = [" ".join(draw.choices("red green blue four five six seven ÄPFEL Äpfel x".split(), k=n)) for n in (1, 2, 3, 40, 400)]
    texts = [t for b in base for t in (b, b.upper(), b + " end", b.replace("red", "rot", 1))] + [None, "", " "]
    rows = near_duplicate_groups(table(list(enumerate(texts)))).collect()
    prints = {i: brute_simhash(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash("one two") % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)


def test_near_links_make_a_forest():
    prints = np.array([0, 1, 3, 7, 15, 31, 31 << 50, (31 << 50) + 7], np.int64)
    links = near_links(prints)
    assert len(links) == 6 and all((int(a) ^ int(b)).bit_count() <= 3 for a, b in links)


def test_components(spark):
    links = spark.createDataFrame([(9, 4), (4, 7), (7, 1), (20, 21), (5, 5), (21, 20)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {9: 1, 4: 1, 7: 1, 1: 1, 20: 20, 21: 20}
    assert connected_components(links.limit(0)).isEmpty()


def brute_repeats(docs):
    seen, left = set(), {}
    for doc, text in docs:
        body, gone = (text or "").encode(), set()
        for at in range(len(body) - 99):
            piece = body[at : at + 100]
            if piece in seen:
                gone.update(range(at, at + 100))
            seen.add(piece)
        left[doc] = bytes(b for i, b in enumerate(body) if i not in gone), len(gone)
    return left


def test_repeated_passages_match_brute_force(table):
    draw = random.Random(5)

    def noise(n):
        return "".join(draw.choices("abcdefg é", k=n))

    shared = noise(400)
    texts = [None, "", noise(99), shared, noise(50) + shared[:101] + noise(70), noise(9) + shared[150:251] + shared[150:260],
             "la " * 200, "x" + "la " * 150, shared, shared[:99], noise(300) + shared[:200] + "!" + shared[201:], "é" * 300]
    docs = list(enumerate(texts))
    for common in (20_000, 1):  # 1: the strings of every shared anchor go one by one
        found = {r.doc_id: (bytes(r.kept), r.n_removed) for r in remove_repeats(table(docs), common).collect()}
        assert found == brute_repeats(docs)
    assert remove_repeats(table([])).isEmpty()


def test_whole_copies_add_nothing_to_look_up(table, monkeypatch):
    draw, rows = random.Random(8), {}
    texts = ["".join(draw.choices("abcdefgh é", k=400)) for _ in range(5)] + ["short"]

    def counted(df, name):
        kept = staged(df, name)
        rows[name] = kept.count()
        return kept

    monkeypatch.setattr(repeats, "staged", counted)
    docs = [(len(texts) * copy + i, text) for copy in range(6) for i, text in enumerate(texts)]
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(table(docs)).collect()}
    assert found == {doc: (*left, int(left[1] > 0)) for doc, left in brute_repeats(docs).items()}
    assert rows["run-bytes"] == 0


def test_passages_of_texts_that_share_a_doc_id(table):
    """Two texts under one doc_id are two documents, a repeated row is one, and rows without a doc_id come first."""
    draw = random.Random(6)
    once, shared, other = ("".join(draw.choices("abcdefgh", k=n)) for n in (200, 150, 300))
    rows = [(1, once + shared), (1, shared), (2, other), (2, other), (None, other[:120]), (3, shared + once)]
    found = sorted((r.doc_id or 0, r.n_removed, len(r.kept)) for r in remove_repeats(table(rows)).collect())
    ones = [row for row in found if row[0] == 1]
    assert ones in ([(1, 0, 350), (1, 150, 0)], [(1, 0, 150), (1, 150, 200)])
    assert [row for row in found if row[0] != 1] == [(0, 0, 120), (2, 120, 180), (2, 120, 180), (3, 350, 0)]


def test_repeated_strings_are_told_apart_by_their_bytes():
    """Different strings in one bucket stay apart, also where they differ in a single byte or repeat with a period."""
    draw = random.Random(7)
    text = "".join(draw.choices("ab", k=400)).encode()
    data = text + text[:150] + b"c" + text[151:300] + b"ab" * 90 + b"a" * 300 + text[5:200]
    starts = sorted(draw.sample(range(len(data) - 99), 900))
    seen, again = set(), []
    for at in starts:
        again.append(data[at : at + 100] in seen)
        seen.add(data[at : at + 100])
    assert repeated_strings(np.frombuffer(data, np.uint8), np.array(starts)).tolist() == again
    assert 0 < sum(again) < len(again)
