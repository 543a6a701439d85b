"""Fill-in-the-middle examples against a plain restatement with regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from cardiostream.llm import fill_middle

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def odd_texts():
    """Made-up texts: mixed scripts, line breaks, markers, empty, null and a very long one."""
    pick = random.Random(5)
    letters = "abzAZ@[`{ \n\t.é漢👍́\x00ß<>PSM"
    texts = [None, "", "a", "é", "abc", "has <P> inside", "a<S>", "<M>", "<P", "S>" * 9, "word " * 300_000, "\n\n"]
    return texts + ["".join(pick.choice(letters) for _ in range(pick.randint(1, 60))) for _ in range(600)]


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_the_restatement_and_give_the_text_back(spark):
    rows = [(n, text, "clash", 1) for n, text in enumerate(odd_texts())]
    rows += [rows[20], (None, "no id here", "clash", 1), (-7, "negative id", "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    examples = fill_middle.fill_in_middle(docs)
    back = examples.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:6] for r in back), key=str) == sorted((expected(*row[:2]) for row in rows), key=str)
    assert {r.form for r in back} == {"plain", "psm", "spm"}
    texts = {row[0]: row[1] or "" for row in rows}
    assert all(r.back == texts[r.doc_id] for r in back)
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_every_unit_is_found_in_its_word():
    data = "ab c, déf 漢字xyz!".encode() * 40
    marks, _ = fill_middle.mark_texts(np.frombuffer(data, np.uint8), np.array([len(data)]))
    ends = np.cumsum([len(unit.encode()) for unit in UNIT.findall(data.decode())]) - 1
    assert marks.position(np.arange(len(ends))).tolist() == ends.tolist()
    assert marks.before(ends).tolist() == list(range(len(ends)))
