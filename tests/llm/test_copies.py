"""Near-duplicates and benchmark passages against brute force."""

import itertools
import random

import numpy as np
import xxhash

from nearscore.llm import decontamination, simhash
from nearscore.llm.components import components
from tests.llm.data import ODD, no_docs, odd_docs, prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprints_of_odd_texts(spark):
    rows = simhash.near_duplicates(odd_docs(spark)).collect()
    assert len(rows) == len(ODD)
    expected = {doc_id: f"{plain_fingerprint(text):016x}" for doc_id, text in ODD}
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == expected
    found = {r["doc_id"]: r["component_id"] for r in rows}
    assert found[2] == found[3] == found[4] == 2 and found[8] == 1 and found[None] is None
    assert simhash.near_duplicates(no_docs(spark)).count() == 0


def test_links_equal_brute_force_also_when_anchors_are_split(spark):
    rng = random.Random(1)
    prints = [0, -1]
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints += [(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))) for _ in range(15)]
    prints = sorted({p - (1 << 64) if p >> 63 and p > 0 else p for p in prints})
    near = [(a, b) for a, b in itertools.combinations(range(len(prints)), 2) if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3]
    expected = smallest_reachable(range(len(prints)), near)
    classes = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    for block in (20_000, 3):
        links = simhash.fingerprint_links(classes, block=block)
        found = {r["id"]: r["component_id"] for r in components(links).collect()}
        assert {n: found.get(n, n) for n in expected} == expected


def test_every_near_pair_shares_an_anchor():
    rng = np.random.default_rng(0)
    half = rng.integers(0, 1 << 31, 200)
    code, index = simhash.anchors(half)
    assert (np.bitwise_count(code ^ half[index]) <= 2).all()
    other, _ = simhash.anchors(half ^ (1 << rng.integers(0, 31, 200)))
    assert len(set(code) & set(other)) >= 200


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(50, 51), (51, 51), (51, 50)], "a long, b long")
    found = {r["id"]: r["component_id"] for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}
    assert components(links.where("false")).count() == 0


def test_masks_find_every_window_with_two_replaced_words():
    for replaced in itertools.combinations(range(decontamination.WINDOW_WORDS), 2):
        assert any(
            all(at + k not in replaced for k, sign in enumerate(mask) if sign == "1")
            for mask in decontamination.MASKS
            for at in range(decontamination.WINDOW_WORDS - len(mask) + 1)
        )


def test_short_passages_are_found_with_every_allowed_change(spark):
    docs, items = [], []
    for n in (3, 7, 8, 10, 12):
        words = [f"w{n}x{k}" for k in range(n)]
        items.append((n, " ".join(words)))
        for replaced in itertools.combinations(range(n), n // 5):
            copy = " ".join("other" if k in replaced else w for k, w in enumerate(words))
            docs.append((100 * n + len(docs) % 100, f"before it {copy} after it"))
        docs.append((-n, " ".join("other" if k <= n // 5 else w for k, w in enumerate(words))))  # one change too many
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(d, d // 100) for d, _ in docs if d > 0}


def test_passages_with_replaced_words_are_found(spark):
    passage = prose(5, 30).split()
    worn = [w if k % 6 else "other" for k, w in enumerate(passage)]
    half = passage[:7] + prose(9, 20).split()
    docs = [
        (1, prose(3, 50) + " " + " ".join(passage).upper() + "! " + prose(4, 9)),
        (2, prose(3, 50) + " " + " ".join(worn)),
        (3, prose(3, 50) + " " + " ".join(half)),
        (4, " ".join(passage)),
        (4, " ".join(passage)),
        *ODD[1:],
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(passage)), (7, " ".join(passage)), (8, None), (9, "too short"), (None, "")], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 7), (2, 7), (4, 7)]
    # The first and last windows may hold up to two words that differ.
    assert all(48 <= r["start"] <= 50 and 80 <= r["end"] <= 82 for r in found if r["doc_id"] == 1)
    assert decontamination.contaminated(odd_docs(spark), items.where("false")).count() == 0
    assert decontamination.contaminated(no_docs(spark), items).count() == 0


def test_passages_of_one_or_two_words_mark_no_documents(spark):
    docs = spark.createDataFrame([(k, f"Yes, see below: {prose(k, 20)}") for k in range(5)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, "see below!")], "item_id long, text string")
    assert decontamination.contaminated(docs, items).count() == 0
