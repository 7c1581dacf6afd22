"""Byte-level BPE with each distinct word encoded once, and decoding by the table of token bytes.

A corpus repeats its words, so encoding them text by text repeats work. Here documents are dealt
into groups; each group lists its distinct words, the words of all groups meet in one shuffle
that encodes each of them once, and their ids return to the group, where every text is put
together from the ids of its words by position. Only distinct words travel, not occurrences.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reptier.llm.byte_words import range_hashes
from reptier.llm.common import id_and_text, read_documents
from reptier.llm.pretokens import SPLIT, pretokens

#: Characters of text in a group: its words and their ids are in memory together.
GROUP_CHARACTERS = 4 << 20
#: Groups whose distinct words make up one shard. Both numbers of shards and of groups grow with the
#: corpus, but a list between the two exists only where they share a word.
GROUPS_PER_SHARD = 16


def pack(values: list[bytes]) -> bytes:
    """A list of byte strings, compressed as one."""
    lengths = np.array([len(values), *map(len, values)], "<u4").tobytes()
    return zstandard.compress(lengths + b"".join(values))


def unpack(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    count = int(np.frombuffer(data, "<u4", 1)[0])
    ends = 4 * (count + 1) + np.concatenate([[0], np.cumsum(np.frombuffer(data, "<u4", count, 4), dtype=np.int64)])
    return [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


@lru_cache(1)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks, read once per process."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(1)
def encoder(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=load_ranks(path), special_tokens={})


@lru_cache(1)
def token_table(path: str) -> np.ndarray:
    """The bytes of every token, at the place of its id."""
    ranks = load_ranks(path)
    table = np.empty(max(ranks.values(), default=0) + 1, object)
    table[list(ranks.values())] = list(ranks)
    return table


def encode_words(words: DataFrame, ranks_path: str) -> DataFrame:
    """(part, words, ids) of (part, shard, words), where ``words`` is a packed list of distinct words.
    The shard of a word is the same in all parts, so its lists meet in one task, which encodes each
    distinct word once."""
    def encode(table: pa.Table) -> pa.Table:
        encoding = encoder(ranks_path)
        known: dict[bytes, bytes] = {}
        ids = []
        for packed in table["words"]:
            listed = unpack(packed.as_py())
            for word in listed:
                if word not in known:
                    known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
            ids.append(pack([known[word] for word in listed]))
        return pa.table({"part": table["part"], "words": table["words"], "ids": pa.array(ids, pa.binary())})

    return words.groupBy("shard").applyInArrow(encode, "part long, words binary, ids binary")


def encode_documents(docs: DataFrame, ranks_path: str, groups: int | None = None) -> DataFrame:
    """(doc_id, ids): ids as little-endian 32-bit integers in a binary; an empty or null text has
    none. Rows with equal or null doc_id are encoded each for itself."""
    docs = id_and_text(docs)
    if groups is None:
        groups = int((docs.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARACTERS) + 1
    shards = groups // GROUPS_PER_SHARD + 1

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch in batches:
            packed = [compressor.compress(text.encode()) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["part"], batch["doc_id"], pa.array(packed, pa.binary())], ["part", "doc_id", "packed"])

    def texts_of(table: pa.Table) -> Iterator[str]:
        read = zstandard.ZstdDecompressor().decompress
        return (read(packed.as_py()).decode() for packed in table["packed"])

    def distinct_words(table: pa.Table) -> pa.Table:
        words = pa.array(sorted(set(chain.from_iterable(map(pretokens, texts_of(table))))), pa.binary())
        offsets = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1].astype(np.int64)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        shard = (range_hashes(data, offsets[:-1], offsets[1:]) % np.uint64(shards)).astype(np.int64)
        present = np.unique(shard)
        packed = [pack(words.filter(pa.array(shard == s)).to_pylist()) for s in present]
        return pa.table({"part": pa.array(np.full(len(present), table["part"][0].as_py()), pa.int64()),
                         "shard": pa.array(present), "words": pa.array(packed, pa.binary())})

    def assemble(table: pa.Table, words: pa.Table) -> pa.Table:
        ids = {word.decode(): x for row in words.to_batches() for listed, known in zip(row["words"], row["ids"])
               for word, x in zip(unpack(listed.as_py()), unpack(known.as_py()))}
        encoded = [b"".join(map(ids.__getitem__, pretokens(text))) for text in texts_of(table)]
        return pa.table({"doc_id": table["doc_id"], "ids": pa.array(encoded, pa.binary())})

    dealt = (docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))
             .mapInArrow(compress, "part long, doc_id long, packed binary").repartition("part"))
    words = encode_words(dealt.groupBy("part").applyInArrow(distinct_words, "part long, shard long, words binary"), ranks_path)
    return dealt.groupBy("part").cogroup(words.groupBy("part")).applyInArrow(assemble, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, bytes): every id looked up in the table of token bytes, joined by position."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(ranks_path)
        for batch in batches:
            texts = [b"".join(table[np.frombuffer(x.as_py(), "<u4")]) for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    return encoded.mapInArrow(decode, "doc_id long, ids binary, bytes binary")


def digests(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of encoded documents. They are decoded and
    digested in one step, one at a time, so no decoded text leaves the task."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(ranks_path)
        for batch in batches:
            rows = []
            for row in batch["ids"]:
                ids = np.frombuffer(row.as_py(), "<u4")
                rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(),
                             hashlib.sha256(b"".join(table[ids])).hexdigest()))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                              pa.array(columns[2], pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def vocabulary_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def round_trip(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode the corpus, and report the length and digests of both results."""
    ranks_path = ranks_path or vocabulary_ranks()
    return digests(encode_documents(read_documents(spark, root), ranks_path), ranks_path)
