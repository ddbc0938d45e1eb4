"""Files of token ids against the tokenizer itself, on small made-up texts with odd ones among them."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickflow.llm import queries, token_files

SCHEMA = "doc_id long, text string, file string"
TEXTS = [
    "Plain words, and a few MORE words.",
    "",
    None,
    " \t\n ",
    "it's <|endoftext|> twice: <|endoftext|>",
    "é é ́x a b c d \x1f ΣΑΣ İstanbul",
    "long " * 30_000,
    "x" * 20_000,
    "same text",
    "same text",
]


@pytest.fixture(scope="module")
def tokenizer():
    return token_files.tokenizer_json("word_bpe_49k.json")


def expected(tokenizer, rows):
    """``doc_id, start, ids`` by encoding whole texts one after another."""
    encoder = Tokenizer.from_str(tokenizer)
    encoder.encode_special_tokens = True
    at, out = 0, []
    for doc_id, text in rows:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, at, np.array(ids, "<u4").tobytes()))
        at += len(ids)
    return out


def test_files_return_the_ids_of_every_text(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 20_000)  # several files
    rows = [(None, "without an id"), *((k * 3 - 5, t) for k, t in enumerate(TEXTS))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in reversed(rows)], SCHEMA).repartition(3)
    folder = f"file://{tmp_path}/ids"
    token_files.write_token_files(docs, tokenizer, folder)
    found = sorted(((r.doc_id, r.start, bytes(r.ids)) for r in token_files.read_token_files(spark, folder, 1000).collect()), key=lambda r: r[1])
    assert token_files.token_files(spark, folder).count() > 1
    assert found == expected(tokenizer, rows)


def test_one_document_is_read_alone(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([(k, f"This is document number {k}, and it says hello to you.", "") for k in range(2000)], SCHEMA)
    folder = str(tmp_path / "ids")
    token_files.write_token_files(docs, tokenizer, folder)
    file = token_files.TokenFile(folder, token_files.token_files(spark, folder).first().file)
    (ids,) = file.find(1234)
    assert ids.tobytes() == expected(tokenizer, [(1234, "This is document number 1234, and it says hello to you.")])[0][2]
    assert file.find(5000) == []
    # the shared dictionary makes short documents smaller than their ids
    assert file.ends[-1] < file.counts[-1] * file.width


def test_no_documents(spark, tokenizer, tmp_path):
    folder = str(tmp_path / "ids")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), tokenizer, folder)
    assert token_files.read_token_files(spark, folder).collect() == []


def test_query_states_place_length_and_checksum(spark, tokenizer, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame([(i, t, "") for i, t in rows], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(tuple(r) for r in queries.token_id_files(spark, str(tmp_path)).collect())
    assert found == [(i, start, len(ids) // 4, zlib.crc32(ids)) for i, start, ids in expected(tokenizer, rows)]


def test_words_of_letters_need_the_model_only(tokenizer):
    encoder = token_files.WordEncoder(tokenizer)
    encoder("Aé , ...")
    encoder.known.tokenizer = None  # from here on, its general way is closed
    text = "Plain words, naïve ÉTÉS... Straße"
    assert encoder(text) + b"\2\0" == np.frombuffer(expected(tokenizer, [(0, text)])[0][2], "<u4").astype("<u2").tobytes()


def test_odd_characters_within_words(tokenizer):
    encoder, draw = token_files.WordEncoder(tokenizer), random.Random(5)
    signs = "abstmdXYZéÉßİıΣςſÅ\u212b\u1100\u1161가中дй'’.,;:!?\"()-_#12²½ª \n\t\x1c\x85\xa0\u0301\u0323\u0338\u200dअि◌<|>"
    texts = ["".join(draw.choices(signs, k=draw.randint(1, 9))) for _ in range(20_000)]
    whole = expected(tokenizer, enumerate(texts))
    differing = [t for t, (_, _, ids) in zip(texts, whole, strict=True) if np.frombuffer(encoder(t) + b"\2\0", "<u2").astype("<u4").tobytes() != ids]
    assert differing == []
