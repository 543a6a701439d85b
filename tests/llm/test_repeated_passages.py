"""Repeated passages against a plain search for every string of 50 bytes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cardiostream.llm import repeated_passages
from cardiostream.llm.repeated_passages import LENGTH

SCHEMA = "doc_id long, text string, block long, kept string"


def made_up_documents(seed=4):
    """Invented texts with shared passages of about 50 bytes and more, copies, one very common passage and odd rows."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdeé漢") for _ in range(pick.randint(2, 9)))
    passages = [" ".join(word() for _ in range(pick.randint(5, 40))) for _ in range(12)]
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 700, "x" * 51, " ".join(word() for _ in range(20_000))]
    for _ in range(150):
        parts = [" ".join(word() for _ in range(pick.randint(0, 40))) for _ in range(pick.randint(1, 4))]
        texts.append(pick.choice(passages[:3]).join(parts) if pick.random() < 0.5 else pick.choice(passages)[: pick.randint(30, 90)].join(parts))
    texts += texts[20:60] + [passages[0]] * 30
    ids = pick.sample(range(-50, 5000), len(texts))
    return list(zip(ids, texts, strict=True)) + [(ids[30], texts[40])]  # one id comes twice


def by_hand(rows):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - LENGTH + 1):
            string = data[at : at + LENGTH]
            first[string] = min(first.get(string, doc_id), doc_id)
    found = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            if first[data[at : at + LENGTH]] < doc_id:
                gone[at : at + LENGTH] = b"\1" * LENGTH
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        found.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(found)


@pytest.mark.parametrize(("block_bytes", "crowd"), [(repeated_passages.BLOCK_BYTES, 100_000), (20_000, 100_000), (5_000, 3)])
def test_cuts_equal_a_plain_search(spark, block_bytes, crowd):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*row, 7, "clash") for row in [*rows, (None, "no id " * 20)]], SCHEMA).repartition(3)
    found = repeated_passages.cut_repeats(docs, block_bytes, crowd).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in found) == by_hand(rows)


def test_no_documents_give_no_rows(spark):
    assert repeated_passages.cut_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_buckets_hold_equal_strings_only():
    pick = np.random.default_rng(1)
    sizes = np.array([60, 50, 200, 75, 50])
    text = pick.integers(97, 99, sizes.sum()).astype(np.uint8)
    text[60:110] = text[150:200]
    members, starts = repeated_passages.equal_strings(text, sizes)
    buckets = [sorted(own.tolist()) for own in np.split(members, starts[1:])]
    assert buckets == [[60, 150]]
