"""Fingerprints and their groups, against comparing all pairs of texts made up for the tests."""

import random
from itertools import combinations

import numpy as np
import xxhash

from claimbench.llm import simhash
from claimbench.llm.components import connected_components


def plain_fingerprint(text):
    # Bytes are cut and put in lower case by ASCII characters only.
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(ids, prints):
    least = {}
    for i, p in zip(ids, prints):
        least[p] = min((x for x in (least.get(p), i) if x is not None), default=None)
    root = {p: p for p in least}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in combinations(least, 2):
        if (a ^ b).bit_count() <= 4:
            root[find(a)] = find(b)
    smallest = {}
    for p, i in least.items():
        smallest[find(p)] = min((x for x in (smallest.get(find(p)), i) if x is not None), default=None)
    return [smallest[find(p)] for p in prints]


def made_up_texts():
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.choice([2, 5, 40, 300]))) for _ in range(80)]
    for i in range(0, 80, 2):
        words = texts[i + 1].split(" ")
        words[rng.randrange(len(words))] = "edited"
        texts[i] = " ".join(words)
    return texts + [None, "", " \n\t", "One", "one", "Ärger ä", "a\x0bb c  d", texts[0], "x " * 700_000]


def test_groups_of_whole_texts(spark, tmp_path):
    texts = made_up_texts()
    rows = [*enumerate(texts), (None, texts[1]), (None, "alone without an id"), (3, texts[3])]
    docs = spark.createDataFrame([(i, x, "x", 1) for i, x in rows], "doc_id long, text string, fingerprint string, root int").repartition(3)
    found = simhash.mark_similar_fingerprints(docs, str(tmp_path / "out")).collect()
    prints = [plain_fingerprint(x) for _, x in rows]
    wanted = zip((i for i, _ in rows), (f"{p:016x}" for p in prints), groups_by_all_pairs([i for i, _ in rows], prints))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))


def test_no_documents(spark, tmp_path):
    assert simhash.mark_similar_fingerprints(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "out")).collect() == []


def test_large_groups_are_split_without_losing_links(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 5))}) for c in centres for _ in range(150)}
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    tiles = simhash.tiled(spark.createDataFrame(signed, "fingerprint long"), str(tmp_path / "out"))
    assert tiles.groupBy("key", "tile").count().agg({"count": "max"}).first()[0] < 100
    roots = {r["node"] % (1 << 64): r["root"] % (1 << 64) for r in connected_components(simhash.links(tiles), str(tmp_path / "components")).collect()}
    prints = sorted(prints)
    wanted = groups_by_all_pairs(prints, prints)
    found = {}
    for p, group in zip(prints, wanted):
        found.setdefault(group, set()).add(roots.get(p, p))
    assert all(len(x) == 1 for x in found.values()) and len({min(x) for x in found.values()}) == len(found)
