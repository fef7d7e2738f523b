import random

import numpy as np
import pytest

from stationflow.llm import repeats
from stationflow.llm.suffixes import equal_neighbours, sorted_suffixes


def _texts(luck, n, alphabet, size):
    """Made-up texts that share passages of many lengths."""
    passages = ["".join(luck.choice(alphabet) for _ in range(luck.randrange(10, 90))) for _ in range(8)]
    out = []
    for _ in range(n):
        parts = [luck.choice(passages) if luck.random() < 0.4 else "".join(luck.choice(alphabet) for _ in range(luck.randrange(size))) for _ in range(luck.randrange(6))]
        out.append("".join(parts) * luck.choice([1, 1, 1, 2]))
    return out


@pytest.mark.parametrize("alphabet", ["ab", "a\x00", "abcdefgh é"])
@pytest.mark.parametrize("depth", [2, 9, 20, 50])
def test_suffixes_are_in_order(alphabet, depth):
    luck = random.Random(depth)
    pieces = [t.encode() for t in _texts(luck, 60, alphabet, 80)] + [b"a" * 120, b"a" * 60 + b"b", b"", b"b" + b"a" * 70]
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(pieces), np.uint8)
    order = sorted_suffixes(data, starts, sizes, depth)
    places = [s + i for s, n in zip(starts, sizes) for i in range(n - depth + 1)]
    assert sorted(order) == places
    strings = [data[p : p + depth].tobytes() for p in order]
    assert strings == sorted(strings)
    assert equal_neighbours(data, order, depth).tolist() == [a == b for a, b in zip(strings, strings[1:])]


def _wanted(rows, length):
    """Spans to remove, from a table of every string."""
    least = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            s = data[i : i + length]
            least[s] = min(least.get(s, np.inf), np.inf if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if least[data[i : i + length]] < (np.inf if doc_id is None else doc_id):
                gone.update(range(i, i + length))
        spans = [i for i in sorted(gone) if i - 1 not in gone], [i + 1 for i in sorted(gone) if i + 1 not in gone]
        out.append((list(zip(*spans)), bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


@pytest.mark.parametrize(("length", "many"), [(50, 1000), (50, 3), (20, 10), (16, 0)])
def test_every_repeat_is_found_and_nothing_else(spark, monkeypatch, length, many):
    luck = random.Random(length + many)
    texts = _texts(luck, 150, "ab", 60) + _texts(luck, 150, "the quick é😀 brown\n", 200)
    texts += [None, "", "x" * 49, "x" * 50, "x" * 400, "x" * 300 + "y", "ab" * 200, "ab" * 100 + "c"]
    texts += [texts[3]] * 20 + [texts[200]] * 20 + [None, ""]
    ids = list(range(len(texts)))
    luck.shuffle(ids)
    rows = [*zip(ids, texts), (None, texts[200]), (None, "z" * 60), (None, "z" * 60), (7, "q" * 70), (7, "q" * 80), (7, "q" * 80)]
    monkeypatch.setattr(repeats, "_GROUP", 1000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)  # several batches hold the same strings
    docs = spark.createDataFrame([(place, i, t, "x") for place, (i, t) in enumerate(rows)], "place int, doc_id long, text string, kept string")
    got = repeats.without_repeats(docs.repartition(5), length, many).select("place", "removed", "kept").collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = {r.place: ([(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in got}
    assert len(got) == len(rows)
    for place, wanted in enumerate(_wanted(rows, length)):
        assert found[place] == wanted, rows[place]


def test_blocks_meet_without_gaps(monkeypatch):
    luck = random.Random(1)
    texts = [t.encode() for t in _texts(luck, 50, "abc", 300)]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    whole = list(repeats._runs(data, ends, 50))
    monkeypatch.setattr(repeats, "_BLOCK", 97)
    anchors = [{s + i: a for r in found for s, n, a in zip(r.start, r.count, r.anchor) for i in range(n)} for found in (whole, repeats._runs(data, ends, 50))]
    assert anchors[0] == anchors[1]
    assert len(anchors[0]) == sum(max(len(t) - 49, 0) for t in texts)


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
