"""A quality filter: how well a language model of trusted text predicts each document.

The model is an interpolated bigram model with modified Kneser-Ney smoothing. The most frequent
words form its vocabulary; all others, and words in capitals, with digits or with many signs, are
known by their shape only, and a word that repeats the one before is marked as such. So shouting,
tables of fragments, symbol noise and endless repetition all look unlike prose.

Counts of word pairs grow with the trusted text, so they stay in shards: texts go in blocks, each
block asks every shard once for the pairs that it holds, and gets their counts back in the same order.
Pairs and counts travel as packed lists. Trusted texts are
dealt into two halves, and each document is judged by the counts of the half it is not in. A text
is rejected when its perplexity lies above nearly all trusted texts in its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reptier.llm.byte_words import NOT_BLANK, Words, byte_set, find_words, mixed, text_slices, word_hashes
from reptier.llm.common import broadcast_up_to, id_and_text, new_folder, read_documents, saved

#: Numbers of words and shapes, which fit two bytes.
CODES = 1 << 16
#: Codes below this one are shapes; 0 stands before the text, and 1 ends it.
FIRST_WORD = 32
#: The code of a word that repeats the one before.
REPEATED = 17
#: A word must stand so often in the corpus to enter the vocabulary.
LEAST_SEEN = 8
#: Words of a block of texts, at most about; a longer text is a block of its own.
BLOCK_WORDS = 2_000_000
#: Characters of text for each shard of the counts, and word counts that a task adds up before it
#: sends them.
SHARD_CHARACTERS, HELD_COUNTS = 24_000_000, 1_000_000
#: Trusted ids, and languages with limits, that are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: The share of trusted texts in a language that the filter keeps.
KEPT_SHARE = 0.998
#: Every text is judged as if so many more words of average trusted text followed, so that the
#: chance wording of a few words does not condemn it.
ADDED_WORDS = 15
#: Trusted texts that a language needs for a limit of its own.
LEAST_TRUSTED = 50

Encoder = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

CAPITALS, DIGITS = byte_set([(0x41, 0x5A)]), byte_set([(0x30, 0x39)])
SIGNS = byte_set([(0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)])


def added_up(keys: np.ndarray, *numbers: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct ``keys`` in order, with the sums of their ``numbers``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[starts], [np.add.reduceat(n[order], starts) if len(starts) else n for n in numbers]


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed; the highest bytes of all come first, as most are 0."""
    return zstandard.compress(values.astype(">i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(">i8").ravel().astype(np.int64)


def pack_ordered(values: np.ndarray) -> bytes:
    """Ascending numbers as their differences."""
    return pack(np.diff(values.view(np.int64), prepend=0))


def shard_count(docs: DataFrame) -> int:
    """How many shards the counts of ``docs`` are dealt over."""
    return int((docs.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARD_CHARACTERS) + 1


def by_shard(pairs: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, places of its pairs) for every shard that holds any of ``pairs``."""
    shard = (mixed(pairs.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
    return ((s, np.flatnonzero(shard == s)) for s in np.unique(shard).tolist())


def frequent_words(docs: DataFrame, count: int = CODES - FIRST_WORD, shards: int | None = None) -> np.ndarray:
    """Sorted hashes of the corpus's most frequent words, ``count`` at most. Every occurrence
    counts, so they are the same however the texts are dealt over files and tasks."""
    shards = shards or shard_count(docs)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                held.append(np.unique(word_hashes(find_words(data, offsets, NOT_BLANK)), return_counts=True))
                if sum(len(words) for words, _ in held) > HELD_COUNTS:
                    held = [total(held)]
                    if len(held[0][0]) > HELD_COUNTS // 2:
                        yield lists(*held.pop())
        if held:
            yield lists(*total(held))

    def total(held: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        words, (numbers,) = added_up(*map(np.concatenate, zip(*held)))
        return words, numbers

    def lists(words: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        # Shards are ranges of the hash, so the differences between its sorted values stay small.
        shard = (words >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        ends = np.searchsorted(shard, np.arange(shards, dtype=np.uint64), "right")
        parts = [(i, a, b) for i, (a, b) in enumerate(zip([0, *ends[:-1]], ends)) if a < b]
        return pa.RecordBatch.from_arrays([
            pa.array([i for i, _, _ in parts], pa.int64()), pa.array([pack_ordered(words[a:b]) for _, a, b in parts], pa.binary()),
            pa.array([pack(numbers[a:b]) for _, a, b in parts], pa.binary())], ["shard", "words", "numbers"])

    def merge(table: pa.Table) -> pa.Table:
        words, numbers = total([(np.cumsum(unpack(w)), unpack(n)) for w, n in zip(table["words"], table["numbers"])])
        often = numbers >= LEAST_SEEN
        return pa.table({"word": words[often], "n": numbers[often]})

    top = (id_and_text(docs).mapInArrow(counts, "shard long, words binary, numbers binary").groupBy("shard")
           .applyInArrow(merge, "word long, n long").orderBy(F.desc("n"), "word").limit(count).select("word").toPandas())
    return np.sort(top["word"].to_numpy(np.int64).view(np.uint64))


def word_codes(words: Words, frequent: np.ndarray) -> np.ndarray:
    """The code of each word: its place in the vocabulary, or its shape."""
    hashes = word_hashes(words)
    counted = lambda table: (sums := np.concatenate([[0], np.cumsum(table[words.data])]))[words.ends] - sums[words.starts]
    length = words.ends - words.starts
    signs = counted(SIGNS)
    shape = 2 + np.searchsorted([4, 8, 14, 30], length) * 2 + (signs > 0)
    shape = np.where(signs > 2, 12, shape)
    shape = np.where(counted(DIGITS) > 0, 13, shape)
    shape = np.where(counted(CAPITALS) > 1, 14 + (signs > 1), shape)
    shape = np.where(signs == length, 16, shape)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        plain = (frequent[at] == hashes) & (shape < 12)
        shape = np.where(plain, FIRST_WORD + at, shape)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])
    return np.where(again, REPEATED, shape).astype(np.uint16)


def with_halves(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, half, text) of every document."""
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half")
    return docs.select("doc_id", "lang", half, F.coalesce("text", F.lit("")).alias("text"))


def encoder(frequent: np.ndarray) -> Encoder:
    """What turns the rows of :func:`with_halves` into those of :func:`encode_texts`."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        total = [0, 0]
        for batch in batches:
            codes = []
            for _, data, offsets in text_slices(batch["text"]):
                words = find_words(data, offsets, NOT_BLANK)
                text = word_codes(words, frequent)
                codes += [text[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
            halves, lengths = batch["half"].to_numpy(), np.array([len(x) // 2 for x in codes], np.int64)
            block = np.zeros(len(codes), np.int64)
            for half in (0, 1):
                until = total[half] + np.cumsum(lengths * (halves == half))
                block = np.where(halves == half, task + (until - lengths) // BLOCK_WORDS * 2 + half, block)
                total[half] = until[-1] if len(until) else total[half]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], batch["half"], pa.array(block), pa.array(codes, pa.binary())],
                                             ["doc_id", "lang", "half", "block", "codes"])

    return encode


def encode_texts(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(doc_id, lang, half, block, codes): two bytes for each word of the text. Even blocks hold
    texts of half 0, and odd ones those of half 1."""
    return with_halves(docs).mapInArrow(encoder(frequent), "doc_id long, lang string, half int, block long, codes binary")


def word_pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(pairs, number of pairs of each text); a text has one more pair than words. Repeated words
    are no context for others, or else one repetition would excuse the next."""
    codes = np.frombuffer(b"".join(b"\0\0" + x + b"\1\0" for x in texts), "<u2")
    pairs = np.where(codes[:-1] == REPEATED, np.uint16(0), codes[:-1]).astype(np.uint32)
    pairs *= np.uint32(CODES)
    pairs += codes[1:]
    lengths = np.array([len(x) // 2 + 1 for x in texts])
    between = np.cumsum(lengths + 1)[:-1] - 1
    return np.delete(pairs, between), lengths


#: Word pairs in ascending order and their counts in both halves, each a packed list.
PACKED = "pairs binary, n0 binary, n1 binary"


def count_pairs(texts: DataFrame, shards: int = 1, encode: Encoder = iter) -> DataFrame:
    """(pair, n0, n1): how often each pair stands in the texts of half 0 and of half 1. Texts without
    codes are encoded by ``encode`` where they are counted; as a step before, that would take a second
    Python worker for each core, and workers keep their memory."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode(batches):
            if len(batch):
                pairs, lengths = word_pairs(batch["codes"].to_pylist())
                second = np.repeat(batch["half"].to_numpy(), lengths).astype(np.int64)
                found, counts = added_up(pairs, 1 - second, second)
                found = found.astype(np.int64)
                yield pa.RecordBatch.from_pylist([{"shard": shard, "pairs": pack_ordered(found[at]), "n0": pack(counts[0][at]),
                                                   "n1": pack(counts[1][at])} for shard, at in by_shard(found, shards)])

    def merge(lists: pa.Table) -> pa.Table:
        columns = [[unpack(x) for x in lists[name]] for name in ("pairs", "n0", "n1")]
        pairs, counts = added_up(np.concatenate([np.cumsum(x) for x in columns[0]]), *map(np.concatenate, columns[1:]))
        return pa.table({"pair": pairs, "n0": counts[0], "n1": counts[1]})

    return (texts.mapInArrow(count, f"shard long, {PACKED}")
            .groupBy("shard").applyInArrow(merge, "pair long, n0 long, n1 long"))


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and of 3 or more, from how many of 1 to 4 there are."""
    n1, n2, n3, n4 = (max(int(n), 1) for n in (n1, n2, n3, n4))
    share = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], [0, .1, .1, .1], [0, 1, 2, 3])


class Smoothing(NamedTuple):
    """What one half's model needs beside the counts of pairs: arrays by code, whose size is fixed."""

    taken: np.ndarray
    total: np.ndarray
    left_over: np.ndarray
    single: np.ndarray

    def bits(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """-log2 P(second word | first word) of pairs seen ``counts`` times."""
        first, second = pairs // CODES, pairs % CODES
        seen = (counts - self.taken[np.minimum(counts, 3)]) / np.maximum(self.total[first], 1)
        return -np.log2(seen + self.left_over[first] * self.single[second])


def smoothing(pairs: DataFrame, count: str) -> Smoothing:
    """The smoothing for the counts in one column of ``pairs``. Single words count in how many
    contexts they stand, not how often. A context never seen leaves everything to single words."""
    seen = pairs.where(F.col(count) > 0)
    exactly = lambda k: F.count(F.when(F.col(count) == k, 1)).alias(f"n{k}")

    def by_code(code: str, *sums) -> tuple[np.ndarray, ...]:
        table = seen.groupBy(F.expr(code).cast("int").alias("code")).agg(*sums).toPandas()
        out = np.zeros((len(sums), CODES))
        out[:, table["code"].to_numpy(np.int64)] = table.iloc[:, 1:].to_numpy(float).T
        return tuple(out)

    taken = discounts(*seen.agg(*(exactly(k) for k in (1, 2, 3, 4))).first())
    total, kinds, ones, twos = by_code(f"pair div {CODES}", F.sum(count), F.count("*"), exactly(1), exactly(2))
    left_over = np.where(total > 0, (taken[1] * ones + taken[2] * twos + taken[3] * (kinds - ones - twos)) / np.maximum(total, 1), 1)
    contexts, = by_code(f"pair % {CODES}", F.count("*"))
    contexts = contexts.astype(np.int64)
    off = discounts(*((contexts == k).sum() for k in (1, 2, 3, 4)))[np.minimum(contexts, 3)]
    every = max(contexts.sum(), 1)
    single = (contexts - off) / every + (off.sum() / every if contexts.any() else 1) / CODES
    return Smoothing(taken, total, left_over, single)


def text_costs(texts: DataFrame, pairs: DataFrame, shards: int = 1) -> DataFrame:
    """(doc_id, lang, bits, words) of encoded texts: what all words of each cost, and their number
    with the end of the text. A repeated word costs bits but is not counted, or else repetition
    would thin out the cost. ``pairs`` has the counts of trusted text."""
    models = texts.sparkSession.sparkContext.broadcast((smoothing(pairs, "n0"), smoothing(pairs, "n1")))

    def ask(block: pa.Table) -> pa.Table:
        asked = np.unique(word_pairs(block["codes"].to_pylist())[0]).astype(np.int64)
        rows = [(block["block"][0].as_py(), shard, pack_ordered(asked[at])) for shard, at in by_shard(asked, shards)]
        return pa.table(dict(zip(("block", "shard", "asked"), map(list, zip(*rows)))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order = np.argsort(batch["pair"].to_numpy())
                found, n0, n1 = (batch[name].to_numpy()[order] for name in ("pair", "n0", "n1"))
                yield pa.RecordBatch.from_pylist([{"shard": shard, "pairs": pack_ordered(found[at]), "n0": pack(n0[at]), "n1": pack(n1[at])}
                                                  for shard, at in by_shard(found, shards)])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        pairs = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(unpack(x)) for x in known["pairs"])])
        order = np.argsort(pairs)
        pairs = np.append(pairs[order], -1)
        halves = [np.append(np.concatenate([np.zeros(0, np.int64), *map(unpack, known[name])])[order], 0) for name in ("n0", "n1")]
        answers = []
        for block, wanted in zip(asked["block"].to_pylist(), asked["asked"]):
            wanted = np.cumsum(unpack(wanted))
            at = np.searchsorted(pairs[:-1], wanted)
            answers.append(pack(np.where(pairs[at] == wanted, halves[1 - block % 2][at], 0)))
        return pa.table({"block": asked["block"], "shard": asked["shard"], "n": pa.array(answers, pa.binary())})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        found, lengths = word_pairs(block["codes"].to_pylist())
        asked, at = np.unique(found, return_inverse=True)
        places, counts = dict(by_shard(asked, shards)), np.zeros(len(asked), np.int64)
        for shard, numbers in zip(answers["shard"].to_pylist(), answers["n"]):
            counts[places[shard]] = unpack(numbers)
        # A pair costs the same wherever it stands, so the costs are found once for each.
        bits = models.value[1 - block["half"][0].as_py()].bits(asked.astype(np.int64), counts)[at]
        starts = np.cumsum(lengths) - lengths
        new = np.add.reduceat((found % CODES != REPEATED).astype(np.int64), starts)
        return pa.table({"doc_id": block["doc_id"], "lang": block["lang"], "bits": np.add.reduceat(bits, starts), "words": new})

    # Texts are grouped twice, by the same shuffle.
    asked = texts.groupBy("block").applyInArrow(ask, "block long, shard long, asked binary")
    known = pairs.mapInArrow(deal, f"shard long, {PACKED}")
    answers = asked.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(answer, "block long, shard long, n binary")
    return (texts.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(score, "doc_id long, lang string, bits double, words long"))


def score_quality(docs: DataFrame, trusted: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """(doc_id, lang, perplexity, allowed, accepted) of every document.

    ``docs`` has doc_id, lang and text; ``trusted`` has the doc_ids to learn from. A document is
    accepted while its perplexity is at most ``allowed``, the quantile ``kept_share`` of trusted
    texts in its language, or of all trusted texts where the language has fewer than 50 or is
    null. No text is judged by counts that it is part of. A null text is an empty one. With no
    trusted text at all, everything is accepted.
    """
    spark = docs.sparkSession
    shards, folder = shard_count(docs), new_folder(spark, "word-pairs")
    frequent = frequent_words(docs, shards=shards)
    trusted = broadcast_up_to(trusted.select("doc_id").distinct(), BROADCAST_ROWS)
    count_pairs(with_halves(docs.join(trusted, "doc_id", "left_semi")), shards, encoder(frequent)).write.parquet(folder)
    costs = saved(text_costs(encode_texts(docs, frequent), spark.read.parquet(folder), shards))
    known = costs.join(trusted, "doc_id", "left_semi")
    mean_bits = known.agg(F.sum("bits") / F.sum("words")).first()[0] or 0.0
    perplexity = F.pow(F.lit(2.0), (F.col("bits") + ADDED_WORDS * mean_bits) / (F.col("words") + ADDED_WORDS))
    limit = F.percentile_approx(perplexity, F.lit(kept_share), F.lit(10_000))
    limits = known.groupBy("lang").agg(limit.alias("own"), F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TRUSTED)
    everywhere = known.agg(limit).first()[0]
    allowed = F.coalesce("own", F.lit(float("inf") if everywhere is None else everywhere))
    return (costs.join(broadcast_up_to(saved(limits.select("lang", "own")), BROADCAST_ROWS), "lang", "left")
            .select("doc_id", "lang", perplexity.alias("perplexity"), allowed.alias("allowed"))
            .withColumn("accepted", F.col("perplexity") <= F.col("allowed")))


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that people labelled as good."""
    return read_documents(spark, root, "labels").where(F.col("quality") == 1)


def accepted_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a corpus that read like its trusted ones."""
    return score_quality(read_documents(spark, root), trusted_documents(spark, root)).where("accepted").drop("accepted")
