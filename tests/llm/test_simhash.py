import random

import numpy as np
import xxhash

from cinder.llm import simhash
from cinder.llm.components import connected_components
from cinder.llm.simhash import keep_one_per_group, near_duplicates, near_links

from .samples import SCHEMA, odd_rows, prose, with_clashes


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, max_bits=3):
    """Smallest position reachable from each value, by comparing all pairs."""
    first = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= max_bits and first[j] < first[i]:
                    first[i], changed = first[j], True
    return first


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [prose(rng, 12) for _ in range(12)]
    for k in range(30):  # near copies: one word changed
        words = texts[k % 12].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ["One two", "ONE\ttwo", "", " ", None, "x", texts[0]]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(groups_of(prints)))


def test_trees_lose_no_link_over_many_leaves_and_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 16)
    monkeypatch.setattr(simhash, "GROUP_ROWS", 20)
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 60)
    values = {int(c) for c in centres}
    for c in centres:  # chains and clusters around each centre, one of them large
        for _ in range(60 if c == centres[0] else 6):
            value = int(c)
            for bit in rng.integers(0, 63, rng.integers(1, 5)):
                value ^= 1 << int(bit)
            values.add(value)
    values = sorted(values)
    links = near_links(spark.createDataFrame([(v,) for v in values], "print bigint"))
    assert all(1 <= (r["a"] ^ r["b"]).bit_count() <= 3 for r in links.collect())
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    first, expected = {}, groups_of(values)
    for value, group in zip(values, expected):
        assert first.setdefault(group, found.get(value, value)) == found.get(value, value)
    assert len(set(first.values())) == len(first)


def test_components_of_a_long_path_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 5000), (6, 7)]
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    roots = {r["node"]: r["root"] for r in rows}
    assert len(rows) == len(roots) == 201 + 300
    assert len({roots[i] for i in range(201)}) == 1 and len({roots[1000 + i] for i in range(300)}) == 1
    assert roots[0] != roots[1000]


def test_one_row_of_each_group_stays(spark):
    docs = with_clashes(spark.createDataFrame(odd_rows(), SCHEMA))
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    # Ids 2, 3, 4 and the row of nulls have no words; both rows of id 1 hold different texts.
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 1, 2, 5, 6, 7]
    assert near_duplicates(docs).count() == len(odd_rows())
    assert near_duplicates(docs.limit(0)).count() == keep_one_per_group(docs.limit(0)).count() == 0
