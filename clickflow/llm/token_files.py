"""Token ids of a corpus in binary files that give access to single documents.

Each file holds documents in ascending order of their ids::

    frames      the ids of each document, compressed on their own (no magic number)
    index       per document: id, end of its frame, and number of token ids
                up to its end, each as a little-endian 64-bit integer
    footer      FOOTER: mark, bytes per token id, documents, SHA-256 of the dictionary

All frames share one zstandard dictionary, trained on serialized ids, so that
short documents compress nearly as well as long ones.  It lies beside the
files under its hash.  To read one document takes the footer, the index and
its frame.

A task writes its file under a name of its own, and ``files/`` (a Parquet
table) names the files that count.  What a lost task left behind is in no
list and is never read.

Defined results: a null or empty text has the closing id alone; a null id
comes first; rows with equal ids are documents of their own, in the order of a
hash of their texts; an empty table gives no files, and reads back as no rows.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
from collections.abc import Iterator
from functools import cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

FOOTER = "<8sIQ32s"
MARK = b"tokenids"
#: In the index, the id of a document without one.
NO_ID = -(1 << 63)
FILE_BYTES = 32 << 20
#: The dictionary is trained on the first ids of this many documents, drawn by a hash.
SAMPLE_DOCS, SAMPLE_IDS = 1000, 1000
DICTIONARY_BYTES = 64 << 10
#: Words whose ids a Python worker remembers before it starts afresh.
WORDS = 1_500_000

MANIFEST = "file string, first_id long, first_draw long, n_docs long, n_ids long"


class Spelling(dict):
    """How the tokenizer's model spells a letter within a word, by code point, for ``str.translate``.

    A space stands for what the tokenizer does not take for a letter.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        letter = self.tokenizer.normalizer.normalize_str(chr(code)) if self.tokenizer.normalizer else chr(code)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(f"a{letter}a") if self.tokenizer.pre_tokenizer else []
        self[code] = pieces[0][0][1:-1] if len(pieces) == 1 else " "
        return self[code]


class KnownWords(dict):
    """Serialized ids by word, found as the words are asked for.

    Most words are letters with at most some marks behind them.  Their letters go
    straight to the tokenizer's model, as its general way through normalizing
    and splitting takes several times as long.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.spelling = Spelling(self.tokenizer)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS:
            self.clear()
        letters = word.rstrip(punctuation)
        spelled = letters.translate(self.spelling) if letters.isalpha() and is_normalized("NFC", letters) else " "
        if " " in spelled:
            ids = self.serialized(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif letters == word:
            ids = self.serialized([token.id for token in self.model.tokenize(spelled)])
        else:
            ids = self[letters] + self[word[len(letters) :]]
        self[word] = ids
        return ids

    def serialized(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)


class WordEncoder:
    """Serialized ids of texts, remembering those of each word.

    Holds for tokenizers that never join what a space separates, nor letters
    and the marks behind them, and that change letters one by one.
    """

    def __init__(self, tokenizer: str):
        self.known = KnownWords(tokenizer)
        self.width = self.known.width

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that they share the words they know."""
    return WordEncoder(tokenizer)


def located(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def trained_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary for the ids of such documents, from a bounded sample of them."""

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"ids": [encode(t)[: SAMPLE_IDS * 2] for t in batch["text"]]})

    drawn = docs.where("text != ''").select(F.substring("text", 1, SAMPLE_IDS * 4).alias("text"), F.xxhash64("doc_id", "text").alias("draw"))
    sample = drawn.orderBy("draw").limit(SAMPLE_DOCS).select("text").mapInPandas(starts, "ids binary")
    parts = [bytes(row.ids) for row in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:  # too few or too short to train on: common content serves as it is
        return b"".join(parts)[:DICTIONARY_BYTES]


def dictionary_of(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> None:
    """Write the ids of ``doc_id, text`` below ``folder``, each document closed by ``end_id``.

    ``tokenizer`` is the content of a tokenizer's JSON file.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    content = trained_dictionary(docs, tokenizer)
    digest = hashlib.sha256(content).digest()
    store, root = located(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{digest.hex()}.dictionary") as out:
        out.write(content)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer)
        # the footer names the format and the dictionary once for all frames
        how = zstandard.ZstdCompressionParameters.from_level(3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_dict_id=False)
        compressor = zstandard.ZstdCompressor(dict_data=dictionary_of(content), compression_params=how)
        end = end_id.to_bytes(encode.width, "little")
        first, index, at, n_ids, out = None, [], 0, 0, None
        store, root = located(folder)
        name = f"{uuid.uuid4().hex}.ids"
        for batch in batches:
            if out is None and len(batch):
                first, out = batch.iloc[0], store.open_output_stream(f"{root}/{name}")
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                ids = encode(text) + end
                at += out.write(compressor.compress(ids))
                n_ids += len(ids) // encode.width
                index.append((doc_id, at, n_ids))
        if out is not None:
            out.write(np.array(index, "<i8").tobytes())
            out.write(struct.pack(FOOTER, MARK, encode.width, len(index), digest))
            out.close()
            yield pd.DataFrame({"file": [name], "first_id": [first["id"]], "first_draw": [first["draw"]], "n_docs": [len(index)], "n_ids": [n_ids]})

    placed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("draw"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = placed.repartitionByRange(max(1, -(-total // FILE_BYTES)), "id", "draw").sortWithinPartitions("id", "draw")
    ordered.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/files")


class TokenFile:
    """One file of token ids, read as far as needed."""

    def __init__(self, folder: str, name: str, dictionaries: dict[bytes, bytes] | None = None):
        store, root = located(folder)
        self.data = store.open_input_file(f"{root}/{name}")
        size = self.data.size()
        end = size - struct.calcsize(FOOTER)
        mark, self.width, n_docs, digest = struct.unpack(FOOTER, self.data.read_at(size - end, end))
        if mark != MARK:
            raise ValueError(f"{name} is not a file of token ids")
        known = {} if dictionaries is None else dictionaries
        if digest not in known:
            with store.open_input_stream(f"{root}/{digest.hex()}.dictionary") as source:
                known[digest] = source.read()
            if hashlib.sha256(known[digest]).digest() != digest:
                raise ValueError(f"the dictionary of {name} was changed")
        self.decompressor = zstandard.ZstdDecompressor(dict_data=dictionary_of(known[digest]), format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        index = np.frombuffer(self.data.read_at(n_docs * 24, end - n_docs * 24), "<i8").reshape(n_docs, 3)
        self.doc_ids, self.ends, self.counts = index[:, 0], index[:, 1], index[:, 2]

    def ids(self, place: int) -> np.ndarray:
        """Ids of the document at ``place``, from 0, as 32-bit integers."""
        start = int(self.ends[place - 1]) if place else 0
        frame = self.data.read_at(int(self.ends[place]) - start, start)
        return np.frombuffer(self.decompressor.decompress(frame), f"<u{self.width}").astype("<u4")

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Ids of each document with this id."""
        return [self.ids(k) for k in range(*np.searchsorted(self.doc_ids, [doc_id, doc_id + 1]))]


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file, n_docs, n_ids`` of each file, and ``start``: the token ids in all files before it."""
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/files")
    before = Window.orderBy("first_id", "first_draw").rowsBetween(Window.unboundedPreceding, -1)  # one small row per file
    return files.select("file", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_token_files(spark: SparkSession, folder: str, batch_bytes: int = 4 << 20) -> DataFrame:
    """``doc_id, start, ids`` of every document below ``folder``.

    ``start`` counts the token ids of all documents before it; ``ids`` holds
    its own as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dictionaries: dict[bytes, bytes] = {}
        for batch in batches:
            for name, base in zip(batch["file"], batch["start"], strict=True):
                file = TokenFile(folder, name, dictionaries)
                starts = base + np.concatenate([[0], file.counts[:-1]])
                # documents whose ids come to about batch_bytes together
                groups = np.flatnonzero(np.diff(file.counts * 4 // batch_bytes, prepend=-1))
                for a, b in zip(groups, [*groups[1:], len(starts)], strict=True):
                    doc_ids = pd.array(file.doc_ids[a:b], "Int64")
                    doc_ids[file.doc_ids[a:b] == NO_ID] = pd.NA
                    yield pd.DataFrame({"doc_id": doc_ids, "start": starts[a:b], "ids": [file.ids(k).tobytes() for k in range(a, b)]})

    files = token_files(spark, folder).select("file", "start")
    return files.repartition(max(1, spark.sparkContext.defaultParallelism), "file").mapInPandas(read, "doc_id long, start long, ids binary")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        return source.read()
