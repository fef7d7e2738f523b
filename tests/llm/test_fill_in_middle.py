import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationflow.llm import fill_in_middle as fim


def _wanted(doc_id, text):
    """One text at a time, in plain Python."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not n or any(m in text for m in fim.Marks()) or h[2] % 100 >= 90:
        return "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_odd_texts_are_arranged_and_restored(spark):
    luck = random.Random(5)
    # made up for the test: marks, half marks, combining characters and null bytes inside texts
    texts = [None, "", "a", "é", "😀", "a<P>b", "<M>", "<P", ">x<", "<", "x\x00y", "é" * 40, "long ☃ " * 2000]
    texts += ["".join(luck.choice("ab<>PSM é😀\n") for _ in range(luck.randrange(60))) for _ in range(400)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no key", "x"), (7, "same key", "x"), (7, "same key", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    got = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == _wanted(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_texts_longer_than_a_window(monkeypatch):
    monkeypatch.setattr(fim, "_WINDOW", 7)
    texts = ["", "ab😀cdéfghijklmnop", "x", "", "😀😀😀😀", "1234567", ""]
    low, high = np.array([0, 3, 0, 0, 1, 0, 0]), np.array([0, 9, 1, 0, 4, 7, 0])
    got = [x.to_pylist() for x in fim.cut(pa.array(texts), low, high)]
    assert got == [[t[:a] for t, a in zip(texts, low)], [t[a:b] for t, a, b in zip(texts, low, high)], [t[b:] for t, b in zip(texts, high)]]


def test_empty_table_and_unclear_marks(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    for marks in [("", "b", "c"), ("ab", "ba", "x"), ("a", "xay", "z"), ("aba", "x", "y")]:
        with pytest.raises(ValueError):
            fim.Marks(*marks).check()
