"""Find passages that earlier documents already hold, with content-defined chunks.

A gear hash rolls over the text, and a word begins a new chunk when the hash of the bytes before
it falls into a fixed range. Cuts depend on nearby bytes alone: after an insertion they fall on
the same words as before. Text without blanks, as in Chinese, Japanese or Thai, is first divided into
pieces in the same way, which then count as words. A digest covers two neighbouring chunks, so that a few common words do
not pass for a copy. Digests found in several documents are joined back to their chunks, and
neighbouring chunks are merged into passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reptier.llm.byte_words import NOT_BLANK, Words, find_words, range_hashes, text_slices
from reptier.llm.common import id_and_text, read_documents

#: One in so many words begins a chunk.
CHUNK_WORDS = 4
#: Words in whole repeated chunks that make a passage. A passage of 50 words has at least so many
#: in all but 3 of 1000 cases: at its ends, parts of chunks are lost.
PASSAGE_WORDS = 20
#: A chunk without a cut is divided after so many words; it takes text that repeats one word.
LONGEST_CHUNK = 32
#: A word of more bytes is text without blanks, and one in so many of its characters begins a piece.
LONGEST_WORD, PIECE_CHARACTERS = 64, 4
GEAR = np.random.default_rng(7).integers(0, 1 << 16, 256, dtype=np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The 16-bit gear hash after each byte: every older byte is shifted by one bit more, so the
    last 16 bytes count. Each step below joins two neighbouring windows into one twice as long."""
    hashes = GEAR[data]
    for width in (1, 2, 4, 8):
        hashes[width:] = hashes[width:] + (hashes[:-width] << np.uint16(width))
    return hashes


def divide_long_words(words: Words, offsets: np.ndarray, gear: np.ndarray) -> Words:
    """``words`` with those beyond LONGEST_WORD cut into pieces. The cuts depend on other bits of the
    gear hash than those that begin a chunk."""
    long = words.ends - words.starts > LONGEST_WORD
    if not long.any():
        return words
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts[long] + 1], edges[words.ends[long]] = 1, -1
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    character = (words.data & 0xC0) != 0x80
    chosen = np.concatenate([[False], (gear[:-1] >> np.uint16(6)) % PIECE_CHARACTERS == 0])
    cuts = np.flatnonzero(inside & character & chosen)
    starts, ends = np.sort(np.concatenate([words.starts, cuts])), np.sort(np.concatenate([words.ends, cuts]))
    first = np.searchsorted(starts, offsets)
    return Words(words.data, starts, ends, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def chunk_table(texts: pa.Array, chunk_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text number, word, end_word, begin, until, digest) of every chunk joined with the one after
    it: word numbers and characters within the text. The last chunk of a text stands alone."""
    for at, data, offsets in text_slices(texts):
        words = find_words(data, offsets, NOT_BLANK)
        if not len(words.starts):
            continue
        gear = gear_hashes(data)
        words = divide_long_words(words, offsets, gear)
        opens = np.zeros(len(words.starts), bool)
        later = words.starts > offsets[words.doc]
        opens[later] = gear[words.starts[later] - 1] < (1 << 16) // chunk_words
        opens[words.first[:-1][np.diff(words.first) > 0]] = True
        numbers = np.arange(len(opens))
        opens |= (numbers - np.maximum.accumulate(np.where(opens, numbers, 0))) % LONGEST_CHUNK == 0
        chunks = np.flatnonzero(opens)
        doc = words.doc[chunks]
        ends = np.append(chunks[1:], len(opens))
        paired = np.append(doc[1:] == doc[:-1], False)
        ends[:-1] = np.where(paired[:-1], ends[1:], ends[:-1])
        begin, until = words.starts[chunks], words.ends[ends - 1]
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        base = characters[offsets[doc]]
        yield (doc + at, chunks - words.first[doc], ends - words.first[doc], characters[begin] - base,
               characters[until] - base, range_hashes(data, begin, until).view(np.int64))


def chunk_digests(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """(doc_id, word, end_word, begin, until, digest) of all texts."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, *columns in chunk_table(batch["text"], chunk_words):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(text)), *(pa.array(c.astype(np.int32)) for c in columns[:-1]),
                     pa.array(columns[-1])], ["doc_id", "word", "end_word", "begin", "until", "digest"])

    return id_and_text(docs).mapInArrow(chunks, "doc_id long, word int, end_word int, begin int, until int, digest long")


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """(doc_id, first_doc_id, begin, until, n_words): passages of ``passage_words`` words or more
    that a document with a smaller doc_id holds too. ``text[begin:until]`` is the passage, up to
    parts of chunks at its ends, and first_doc_id the earliest holder of most of its chunks.

    Rows without a doc_id are left out, and rows that share one count as one document, whose
    repetitions of itself stay. Null, empty and blank texts have no passages.
    """
    chunks = chunk_digests(docs.where(F.col("doc_id").isNotNull()), chunk_words)
    repeated = (chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
                .where(F.col("first_doc_id") < F.col("last")).drop("last"))
    copies = chunks.join(repeated, "digest").where(F.col("doc_id") > F.col("first_doc_id"))
    order = Window.partitionBy("doc_id").orderBy("word")
    apart = F.col("word") > F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (copies.withColumn("run", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(order))
            .groupBy("doc_id", "run")
            .agg(F.mode("first_doc_id", True).alias("first_doc_id"), F.min("begin").alias("begin"),
                 F.max("until").alias("until"), (F.max("end_word") - F.min("word")).alias("n_words"))
            .where(F.col("n_words") >= passage_words).drop("run"))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """(doc_id, text) of all documents without ``passages``; a null text stays null."""
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "until"))).alias("cuts"))
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    step = lambda a, c: F.struct(
        F.concat(a["kept"], F.substring("text", a["at"] + 1, c["begin"] - a["at"])).alias("kept"), c["until"].alias("at"))
    cut = F.aggregate("cuts", start, step, lambda a: F.concat(a["kept"], F.substring("text", a["at"] + 1, F.length("text"))))
    return (docs.select("doc_id", "text").join(cuts, "doc_id", "left")
            .select("doc_id", F.when(F.col("cuts").isNull(), F.col("text")).otherwise(cut).alias("text")))


def copied_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a corpus that an earlier document holds."""
    return repeated_passages(read_documents(spark, root))
