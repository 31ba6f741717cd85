import glob
import os
import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinder.llm import token_files
from cinder.llm.token_files import PieceEncoder, TokenFile, pack, read_token_files, write_token_files

from .samples import SCHEMA, odd_rows, prose, with_clashes

VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def test_any_token_can_be_read_alone():
    rng = np.random.default_rng(41)
    for size in (0, 1, 7, 511, 512, 513, 1_024, 5_000):
        ids = (rng.integers(0, 2**32, size) >> rng.integers(0, 33, size).clip(0, 31)).astype("<u4")
        cuts = sorted(rng.integers(0, size + 1, 5).tolist())
        tokens = TokenFile(pack(ids, [0, *cuts], [3, None, -5, 0, 2**40, 7]) + b"\n")
        assert [tokens[i] for i in range(len(tokens))] == ids.tolist()
        assert tokens.doc_ids == [3, None, -5, 0, 2**40, 7] and tokens.starts == [0, *cuts, size]
        for start, stop in zip(tokens.starts, tokens.starts[1:]):
            assert tokens.tokens(start, stop).tolist() == ids[start:stop].tolist()


def test_pieces_give_the_tokens_of_the_whole_text(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_PIECES", 300)
    rng, tokenizer = random.Random(42), Tokenizer.from_str(VOCABULARY)
    encoder = PieceEncoder(VOCABULARY)
    marks = [" ", "  ", " \n", "\n ", "\t", "'s", "'ll ", "don't", "1 2", "é", "漢 字", " ", "  ", "\x1c", "\x85",
             "<|endoftext|>", ".", " ?", "a", "B", "🙂", "\r\n", "​"]
    for _ in range(40):
        texts = ["".join(rng.choice(marks) for _ in range(rng.randint(0, 12))) for _ in range(80)]
        for text, ids in zip(texts, encoder.ids(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_known_word_is_not_encoded_again_beside_a_stop(monkeypatch):
    rng, tokenizer, encoder = random.Random(44), Tokenizer.from_str(VOCABULARY), PieceEncoder(VOCABULARY)
    words, stops = ["So", "été", "don't", "x2", "漢", "Ωmega"], [*".,;:!?\n", "...", "\n\n", "?!", ". ", ""]
    texts = [" ".join(rng.choice(words) + rng.choice(stops) for _ in range(9)) for _ in range(300)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.ids(texts)] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoder.ids(["One. Two, three! two"])
    encoded = []
    monkeypatch.setattr(encoder, "_encode", lambda text: encoded.append(text))
    assert len(encoder.ids(["One, two. Two three, two!"])[0]) > 0 and not encoded


def expected(rows):
    """``doc_id, start, ids`` in order, encoded text by text."""
    tokenizer, at, found = Tokenizer.from_str(VOCABULARY), 0, []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        found.append((doc_id, at, ids))
        at += len(ids)
    return found


def test_files_hold_every_document_in_order(spark, scratch_dir):
    rng = random.Random(43)
    rows = [(k * 3, prose(rng, rng.randint(0, 30))) for k in range(400)]
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id bigint, text string").repartition(7)
    write_token_files(docs, VOCABULARY, f"{scratch_dir}/tokens", file_tokens=3_000)
    found = read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found] == expected(rows)
    files = [TokenFile(Path(f).read_bytes()) for f in glob.glob(f"{scratch_dir}/tokens/part-*")]
    assert len(files) > 8 and all(len(f) <= 3_000 or len(f.doc_ids) == 1 for f in files)


def test_odd_rows(spark, scratch_dir):
    docs = with_clashes(spark.createDataFrame(odd_rows(), SCHEMA))
    write_token_files(docs, VOCABULARY, f"{scratch_dir}/odd")
    found = read_token_files(spark, f"{scratch_dir}/odd").orderBy("start").collect()
    ids = [r["doc_id"] for r in found]
    assert ids == sorted(ids, key=lambda d: (d is not None, d or 0)) and len(ids) == len(odd_rows())
    one_by_one = sorted(str((d, ids)) for d, _, ids in expected([r[:2] for r in odd_rows()]))
    assert sorted(str((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist())) for r in found) == one_by_one
    assert [r["start"] for r in found] == np.cumsum([0] + [len(r["ids"]) // 4 for r in found])[:-1].tolist()
    write_token_files(docs.limit(0), VOCABULARY, f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0
    broken = docs.limit(1).select("doc_id", F.expr("cast(X'61FF62' AS string)").alias("text"))
    write_token_files(broken, VOCABULARY, f"{scratch_dir}/broken")
    assert len(read_token_files(spark, f"{scratch_dir}/broken").first()["ids"]) > 4
