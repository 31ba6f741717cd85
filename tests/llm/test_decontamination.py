import hashlib
import random
import re

from cinder.llm.decontamination import PassageIndex, contamination, remove_contaminated
from cinder.llm.queries import benchmark_contamination
from tests.conftest import data_dir

from .samples import SCHEMA, odd_rows, prose, with_clashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(docs, items, window=10):
    """Compares every window of every item with every place of every document."""
    found = {}
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(window, len(item))
            for s in range(len(item) - size + 1 if item else 0):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == item[s:s + size]:
                        hit.update(range(at, at + size))
                        ids.add(str(item_id))
        found[doc_id] = (len(own), sorted(hit), sorted(ids))
    return found


def test_finds_the_same_words_as_brute_force(spark):
    rng = random.Random(3)
    items = [(k, prose(rng, 3)) for k in range(8)] + [(9, "Only four short words"), (10, ""), (11, None), (12, "go " * 15)]
    docs = []
    for k in range(40):
        text = prose(rng, 5)
        if k % 3 == 0:  # part of an item, in other case and marks
            part = items[k % 8][1].split()
            text += " " + ", ".join(part[k % 7:k % 7 + 6 + k % 9]).upper() + " " + prose(rng, 1)
        if k % 5 == 0:
            text += " only FOUR short-words"
        docs.append((k, text))
    docs += [(100, "go " * 40), (101, "go " * 9), (102, None), (103, "")]
    found = contamination(spark.createDataFrame(docs, "doc_id bigint, text string"),
                          spark.createDataFrame(items, "item_id bigint, text string")).collect()
    expected = by_brute_force(docs, items)
    assert {r["doc_id"]: (r["n_words"], r["hit"], r["items"]) for r in found} == expected
    assert any(hit for _, hit, _ in expected.values())


def test_repetitive_texts_take_time_in_proportion_to_their_length():
    looked_up = 0

    class Words(list):
        """Counts the words that are taken out for a comparison."""

        def __getitem__(self, at):
            nonlocal looked_up
            looked_up += at.stop - at.start if isinstance(at, slice) else 1
            return super().__getitem__(at)

    index = PassageIndex([("song", [b"la"] * 2_000), ("other", [b"la"] * 12)], {b"la": 1}, 10)
    hit, found = index.search(Words([b"la"] * 20_000))
    assert len(hit) == 20_000 and found == {0, 1}
    assert looked_up <= 20 * 20_000


def test_blocks_of_items_add_up(spark, monkeypatch):
    rng = random.Random(5)
    items = [(k, prose(rng, 2)) for k in range(12)]
    docs = spark.createDataFrame([(k, items[k][1] + " " + items[11 - k][1]) for k in range(12)],
                                 "doc_id bigint, text string")
    table = spark.createDataFrame(items, "item_id bigint, text string")
    whole = contamination(docs, table).orderBy("doc_id").collect()
    monkeypatch.setattr("cinder.llm.decontamination.BLOCK_BYTES", 400)
    assert contamination(docs, table).orderBy("doc_id").collect() == whole
    assert remove_contaminated(docs, table).count() == 0


def test_odd_rows_stay_and_columns_are_untouched(spark):
    docs = with_clashes(spark.createDataFrame(odd_rows(), SCHEMA))
    items = spark.createDataFrame([(None, "a plain text of several words"), (2, None)], "item_id bigint, text string")
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert kept.count() == len(odd_rows()) - 3
    found = contamination(docs, items)
    assert found.filter("size(hit) = 6 and size(items) = 0").count() == 2  # ids 1 and null
    assert contamination(docs.limit(0), items).count() == 0
    assert remove_contaminated(docs, items.limit(0)).count() == docs.count()


def test_digest_of_items(spark):
    rows = benchmark_contamination(spark, data_dir("sf0.001")).collect()
    assert len(rows) == spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").count()
    none = hashlib.sha256(b"").hexdigest()
    assert all((r["items_sha256"] == none) == (r["n_items"] == 0) for r in rows)
    assert all(r["contaminated"] == (r["n_hit"] > 0) for r in rows)
