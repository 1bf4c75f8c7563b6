"""Encoding, decoding and packing, held against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from newsframe.llm import bpe, packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts with unusual spacing, contractions, scripts and special tokens.
ODD = [None, "", "  ", "a  b\n\n c     x", "don't '' 's !'s 12's é's ?'t", "x" * 5000, "日本語 テスト　日本",
       "<|endoftext|>foo <|endoftext|> bar<|endoft", "a　 b\t\t\x0b\x1c\x1d c", "🙂🙂 ok\u0085\u0085 z", "1'll2've"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    letters = " \n\t'aest1?!<|é 日llvre  .,ABÃ "
    return ODD + ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(1500)] + ["word " * 3000] * 3


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def expected(texts):
    library = Tokenizer.from_file(PATH)
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_equal_the_library_and_decode_to_the_text(docs, texts, expected):
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, PATH), PATH).collect()}
    assert [got[i].ids for i in range(len(texts))] == expected
    assert [got[i].decoded for i in range(len(texts))] == [t or "" for t in texts]


def test_packing_keeps_every_id_once_and_leaves_no_gap(docs, texts, expected):
    pieces = packing.pack(docs, PATH, capacity=256).toPandas()
    by_doc = dict(list(pieces.sort_values("start").groupby("doc_id")))
    for i, ids in enumerate(expected):
        own = by_doc[i]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*ids, 1]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids) + 1).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    sizes = pieces.groupby("sequence_id").length.sum()
    assert sizes.max() == 256 and all(n & (n - 1) == 0 for n in sizes)


def test_closest_counts_matches_exhaustive_search():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        counts = {n: lengths.count(n) for n in lengths}
        capacity = rng.randint(1, 60)
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= capacity}
        chosen = packing.closest_counts(counts, capacity)
        assert sum(chosen) == max(sums)
        assert all(chosen.count(n) <= counts[n] for n in chosen)


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert packing.pack(none, PATH).count() == bpe.token_digests(none, PATH).count() == 0
