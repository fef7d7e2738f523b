import random

import pytest

from stationflow.llm.alignment import common_length
from stationflow.llm.components import connected_components
from stationflow.llm.near_duplicates import near_duplicate_classes, without_near_duplicates


def _common(a, b):
    """The textbook table, to compare with."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


def test_common_length_matches_the_full_table():
    luck = random.Random(0)
    for _ in range(300):
        a = [luck.randrange(6) for _ in range(luck.randrange(20))]
        b = [luck.randrange(6) for _ in range(luck.randrange(20))]
        assert common_length(a, b) == _common(a, b) == common_length(a, b, band=20)


def test_components_of_a_path_a_star_and_a_pair(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101 + i) for i in range(30)] + [(200, 201), (201, 200), (300, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {got.get(i, 0) for i in range(41)} == {0}
    assert {got.get(i, 100) for i in range(100, 131)} == {100}
    assert got[201] == 200 and 300 not in got


@pytest.fixture(scope="module")
def documents(spark):
    luck = random.Random(1)
    text = lambda n: " ".join("".join(luck.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    base, other, long_one = text(200), text(200), text(20_000)
    near = base.split()
    near[50], near[120] = "changed", "words"
    far = base.split()
    for i in range(0, 200, 7):
        far[i] = "far"
    rows = [
        (1, base), (2, base), (2, base), (3, " ".join(near)), (4, " ".join(far)), (5, other), (6, other.upper() + "!"),
        (7, None), (8, ""), (9, "!!"), (10, "two words"), (11, "two words"), (12, long_one), (13, long_one + " end"), (None, "no id here"),
    ]
    # many near copies of one text that are less like each other than like it
    hub = text(300)
    for i in range(60):
        copy = hub.split()
        for k in luck.sample(range(300), 5):
            copy[k] = f"edit{i}"
        rows.append((100 + i, " ".join(copy)))
    rows.append((160, hub))
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class_id string")


def test_classes(documents):
    got = near_duplicate_classes(documents).collect()
    classes = {}
    for r in got:
        classes.setdefault(r.class_id, []).append(r)
    ids = {k: sorted(r.doc_id or 0 for r in v) for k, v in classes.items()}
    assert ids[1] == [1, 2, 2, 3]
    assert ids[5] == [5, 6] and ids[7] == [7, 8] and ids[10] == [10, 11] and ids[12] == [12, 13]
    assert ids[4] == [4] and ids[9] == [9]
    assert ids[100] == list(range(100, 161))
    assert all(sum(r.stays for r in v) == 1 and v[0].class_size == len(v) for v in classes.values())


def test_one_row_of_each_class_stays(documents):
    kept = sorted(r.doc_id or 0 for r in without_near_duplicates(documents.filter("doc_id is null or doc_id < 100")).collect())
    assert kept == [0, 1, 4, 5, 7, 9, 10, 12]
    same = documents.filter("doc_id = 2")
    assert without_near_duplicates(same).count() == 1
    assert without_near_duplicates(documents.limit(0)).count() == 0


def test_near_copies_among_many_half_similar_texts(spark):
    luck = random.Random(3)
    words = lambda n: ["".join(luck.choice("abcdefgh") for _ in range(7)) for _ in range(n)]
    common, rows = words(170), []
    for i in range(1500):
        own = words(30)
        rows.append((i, " ".join(common + own)))
        if i < 60:
            rows.append((10_000 + i, " ".join(common + own[:15] + words(15))))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i % 10_000 for i, _ in rows}
