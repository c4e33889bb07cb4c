"""Token ids against the public tokenizer libraries, and their files by round trips."""

import hashlib
import os
import random
import tempfile
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from scanfold.llm import byte_bpe, token_files
from scanfold.llm.columns import Memo

LETTERS = "ab'sretT  \n\té漢🙂x12,.!A W̊ÄΣ<|\x1c="


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.encoder(byte_bpe.rank_file())


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    made = ["".join(chance.choices(LETTERS, k=chance.randrange(40))) for _ in range(300)]
    return [None, "", " ", "a" * 5000, "word " * 3000, "same text", "same text", *made]


def test_ids_equal_the_library_s(spark, encoder, texts):
    public = tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "IDS2").selectExpr("*", "'x' AS Ids")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect()
    for row in rows:
        text = texts[row["IDS2"]] or ""
        assert row["ids"] == public.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_edits_cut_only_what_changes(encoder):
    chance = random.Random(4)
    for _ in range(2000):
        text, new = ("".join(chance.choices(LETTERS, k=chance.randrange(n))) for n in (40, 5))
        start = chance.randint(0, len(text))
        end = chance.randint(start, len(text))
        pieces = encoder.replace(encoder.pattern.findall(text), start, end, new)
        assert pieces == encoder.pattern.findall(text[:start] + new + text[end:])


def test_appending_extends_the_last_tokens(encoder):
    piece = b"unbelievablyunbelievable"
    assert encoder.extend(piece, encoder.extend(piece[:9], [b""])) == encoder.extend(piece, [b""])


def test_known_prefixes_hold_no_copies_of_tokens():
    encoder = byte_bpe.PrefixEncoder(byte_bpe.encoder(byte_bpe.rank_file()).ranks)
    encoder.encode("unbelievably made-up words " + "unbelievably" * 5)
    kept = [*encoder.last.values(), *(token for pair in encoder.apart for token in pair)]
    assert kept and all(token is encoder.tokens[encoder.ranks[token]] for token in kept)


def test_common_values_stay_when_many_others_pass():
    computed = []
    squares = Memo(lambda n: computed.append(n) or n * n, 10)
    for n in range(1, 100):
        assert (squares[0], squares[n]) == (0, n * n)
        assert len(squares) + len(squares.earlier) <= 10
    assert computed == [*range(100)]
    squares.clear()
    assert squares[0] == 0 and computed[-1] == 0


def test_token_files_give_back_every_document(spark, texts):
    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    public.encode_special_tokens = True
    docs = spark.createDataFrame([(7 * i % 1009, text) for i, text in enumerate(texts)], "doc_id long, text string")
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(token_files.tokenize(docs.repartition(3)), path)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for row, (key, text) in zip(rows, sorted(docs.collect(), key=lambda r: r[0]), strict=True):
        expected = np.array([*public.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert (row["doc_id"], row["start"], bytes(row["ids"])) == (key, start, expected)
        start += len(expected) // 4


def test_a_word_is_merged_once_for_all_cases_and_marks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = token_files.WordTokenizer(file.read())
    merged, merges = [], words.merges
    words.merges = SimpleNamespace(tokenize=lambda word: merged.append(word) or merges.tokenize(word))
    texts = ["River, river (river) RIVER.", None, "River!?\nriver; Été, été."]
    ids, ends = words.encode(pa.array(texts), 1)
    expected = [[*words.tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == expected
    assert len(merged) == 2


@pytest.mark.parametrize("limit", [4, 6, 18])
def test_codes_fit_their_limit(limit):
    counts = {i: 3**i for i in range(14)}
    lengths = token_files.code_lengths(counts, limit)
    assert max(lengths.values()) <= limit and sum(2.0**-n for n in lengths.values()) <= 1
    ids = np.array(random.Random(5).choices(range(14), k=1000))
    code = token_files.CanonicalCode(lengths, limit)
    assert (code.decode(*code.encode(ids), len(ids)) == ids).all()


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(token_files.tokenize(none), path)
    assert token_files.read_token_files(spark, path).count() == 0
    assert byte_bpe.encode_texts(none).count() == 0
