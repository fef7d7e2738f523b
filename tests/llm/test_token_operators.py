import os
import random
import zlib

import numpy as np
import pytest

from stationflow.llm import prefix_tokens, token_files
from stationflow.llm.packed_ids import BLOCK, PACKINGS, pack, unpack
from stationflow.llm.pieces import PieceVocabulary
from stationflow.session import fresh_dir

# made up for the test: texts that tokenizers treat in special ways
ODD_TEXTS = [
    "", " ", "it's they're we'll I'd 'tis ''s x'S a 's \n'm", "a  b\n\n c \t\n", "1234 5 ²½ x1y",
    "<|endoftext|> a<|endoftext|><|startoftext|>", "İstanbul ΣΑΣ éa ́", "日本語 テスト。", "😀😀 a😀b", "a_b-c...d'",
    "\r\n\r\nThe", "x\x00y", "<|x|>", "don't'll're've'ss", "word " * 3000,
]


def _path(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.path.join(folder, name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_same_ids_as_the_tokenizer(name):
    vocab = PieceVocabulary(_path(name))
    luck = random.Random(3)
    texts = ODD_TEXTS + ["".join(luck.choice("a b'sretvlmd1.\n\t Éß²ǅ́-<|>'") for _ in range(30)) for _ in range(500)]
    ids, sizes = vocab.encode(texts)
    wanted = [e.ids for e in vocab.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == [len(x) for x in wanted]
    assert ids.tolist() == [i for x in wanted for i in x]


def test_every_prefix_has_its_exact_count():
    vocab = PieceVocabulary(_path("word_bpe_49k.json"))
    text = "It's an unbelievable story, they'll say: 1234 words?! éclair"
    table = next(prefix_tokens.prefix_tables(vocab, [text]))
    for end in range(len(text) + 1):
        wanted = len(vocab.tokenizer.encode(table.text[:end], add_special_tokens=False).ids)
        assert table.count(vocab, end) == wanted, text[:end]
    for budget in range(0, 25):
        end = table.longest(budget)
        assert table.count(vocab, end) <= budget


def test_token_budgets_of_odd_documents(spark):
    path = _path("word_bpe_49k.json")
    rows = [(i, t, "x") for i, t in enumerate([None, *ODD_TEXTS])] + [(None, "same", "x"), (3, "same", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = prefix_tokens.token_budgets(docs, path, budget=100).collect()
    vocab = PieceVocabulary(path)
    wanted = sorted((i is None, i or 0, len((t or "").encode()), len(vocab.tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == wanted
    assert all(r.over_limit == (r.n_tokens > 100) and r.budget_tokens <= 100 for r in got)


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("top", [1, 2, 50_257, 2**32, 2**59])
def test_packed_ids_come_back(n, top):
    luck = np.random.default_rng(n)
    ids = luck.integers(0, top, n, dtype=np.uint64)
    ids[::3] %= 5
    words, blocks = pack(ids)
    assert (unpack(words, blocks, n) == ids).all()


def test_every_word_holds_as_many_ids_as_fit():
    luck = np.random.default_rng(3)
    ids = luck.integers(0, 2 ** luck.integers(1, 40, 2600), dtype=np.uint64)
    expected = []
    for block in (ids[i : i + BLOCK].tolist() for i in range(0, len(ids), BLOCK)):
        while block:
            selector, count = next((s, n) for s, (n, width) in enumerate(PACKINGS) if max(block[:n]) < 1 << width)
            expected.append(selector)
            block = block[count:]
    assert (pack(ids)[0] & np.uint64(15)).tolist() == expected


def test_token_files_hold_one_stream_in_document_order(spark):
    path = _path("byte_bpe_50k.json")
    rows = [(7 * i % 31, t) for i, t in enumerate([None, *ODD_TEXTS])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = fresh_dir(spark, "test-token-files")
    token_files.write_token_table(docs, folder, path, end_id=2)
    got = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_table(spark, folder).collect()}
    vocab, start = PieceVocabulary(path), 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*vocab.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert prefix_tokens.token_budgets(docs, _path("word_bpe_49k.json"), 10).count() == 0
    folder = fresh_dir(spark, "test-token-files")
    token_files.write_token_table(docs, folder, _path("byte_bpe_50k.json"), end_id=2)
    assert token_files.read_token_table(spark, folder).count() == 0
