"""Token ids in ORC files: written in document order, read back by stripe or by document.

ORC stores integers with run-length and bit-packed encoding, keeps an index of minima and
maxima for every few thousand rows, and here also Bloom filters on the document ids. A reader
can take stripes in parallel, and one that wants some documents skips the others' stripes.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reptier.llm.common import id_and_text, new_folder, read_documents, saved
from reptier.llm.pretokens import pretokens

#: Encoded pieces that a worker remembers before it starts afresh.
REMEMBERED_PIECES = 1_000_000
ORC_OPTIONS = {"compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "2000", "orc.stripe.size": str(64 << 20)}

# A vocabulary is loaded, and common pieces are encoded, once in each worker process.
_encoders: dict[str, PieceEncoder] = {}


def byte_letters() -> str:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1
    characters stand for themselves, the others for characters from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(hidden)) for b in range(256))


class PieceEncoder(dict):
    """Little-endian 32-bit ids of each piece of text, encoded when first asked for."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.model = Tokenizer.from_file(vocabulary).model
        self.letters = byte_letters()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        letters = piece.encode().decode("latin-1").translate(self.letters)
        ids = self[piece] = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return ids


def token_ids(docs: DataFrame, vocabulary: str, end_id: int | None = 0) -> DataFrame:
    """(doc_id, ids): the byte-level BPE ids of each text, then ``end_id`` unless it is None.
    Strings of special tokens in a text are ordinary text. Rows keep their order."""
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _encoders:
            _encoders[vocabulary] = PieceEncoder(vocabulary)
        encoder = _encoders[vocabulary]
        for batch in batches:
            ids = [b"".join(map(encoder.__getitem__, pretokens(text))) + end
                   for text in map(pa.StringScalar.as_py, batch["text"])]
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)], ["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int | None = 0) -> None:
    """Encode all texts and write them to ORC files in ascending order of doc_id (nulls first,
    equal ids by text). ``slice`` numbers the files' contents in that order."""
    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    (token_ids(ordered, vocabulary, end_id).withColumn("slice", F.spark_partition_id())
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, ids, slice) of all documents, or of ``doc_ids``: Spark then skips the stripes and
    row groups whose index or Bloom filter excludes them."""
    tokens = spark.read.schema("doc_id long, ids array<int>, slice int").orc(path)
    return tokens if doc_ids is None else tokens.where(F.col("doc_id").isin(doc_ids))


def token_positions(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of token files: where each document begins in the
    sequence of all ids, and a checksum of its ids as little-endian 32-bit integers.

    Running sums are taken within each slice, and then one total per slice before it is added.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            offsets = lists.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["slice"], pa.array(np.diff(offsets), pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "slice", "n_tokens", "ids_crc32"])

    rows = saved(tokens.select("doc_id", "slice", "ids").mapInArrow(
        measure, "doc_id long, slice int, n_tokens long, ids_crc32 long"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy("slice").agg(F.sum("n_tokens").alias("total"))
              .select("slice", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("slice").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(slices, "slice")
            .select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def encoded_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Write the corpus to token files and report each document's place in them."""
    path = new_folder(spark, "token-files")
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_documents(spark, root), path, vocabulary)
    return token_positions(read_token_files(spark, path))
