import gc
import json
import os
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarmac.llm.token_counts import PieceCounts, count_tokens
from tarmac.llm.word_pieces import WordPieces, encode_words

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs TOKENIZER_DIR, a folder of tokenizer files")

# Made-up texts with unusual characters, special tokens and spacing.
ODD = ["", " ", "\n\n  \t", "Hello, hello WORLD's  they'll", "<|endoftext|>a<|startoftext|><|ENDOFTEXT|>", "ΑΣ ΟΔΟΣ İstanbul ǅ",
       "école   x​y\x1c\x85z", "日本語 テスト 🤗🤗 👩‍👩‍👧", "a" * 3000, "1234 ½ ٣٤ x²", "don't DON'T 'tis ''s", "</w> w</w> Ġ",
       "ẞ ß ﬁ K Ω ͅ", "!!!???***$$$ ###", "﻿bom \x00 nul"]


@pytest.fixture(scope="module")
def texts(mid_dir):
    import pyarrow.parquet as pq

    return ODD + [t or "" for t in pq.read_table(f"{mid_dir}/documents.parquet", columns=["text"])["text"].to_pylist()[:300]]


def test_word_pieces_equal_the_library(texts):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    with open(path) as file:
        own = WordPieces(json.load(file))
    for text, ids in zip(texts, own.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == want, text[:80]
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_counts_equal_the_library(texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path) as file:
        counts = PieceCounts(file.read()).count(texts)
    assert counts == [len(library.encode(text, add_special_tokens=False).ids) for text in texts]


def test_nulls_and_other_columns(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "a b", 6), (None, "", 7)], "doc_id long, text string, n_tokens int")
    counted = count_tokens(docs, os.path.join(FOLDER, "byte_bpe_50k.json")).collect()
    assert sorted(r["n_tokens"] for r in counted) == [0, 0, 2]
    encoded = encode_words(docs, os.path.join(FOLDER, "word_bpe_49k.json")).collect()
    assert sorted((len(r["ids"]), r["decoded"]) for r in encoded) == [(0, ""), (0, ""), (8, "a</w> b</w>")]


def test_workers_forget_words_when_they_turn_to_other_work(spark):
    def encoders(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(type(o) is WordPieces for o in gc.get_objects())]})

    docs = spark.range(64, numPartitions=8).selectExpr("id AS doc_id", "concat('word', id) AS text")
    assert encode_words(docs, os.path.join(FOLDER, "word_bpe_49k.json")).count() == 64
    assert {r["n"] for r in docs.mapInArrow(encoders, "n long").collect()} == {0}
