"""Find benchmark passages in training text with a positional inverted index.

The index holds, for each term, the documents and word positions where it stands. Only terms
that can decide a match are stored: a phrase is looked up by its rarest terms, and a phrase
with a term that no document holds is given up at once. The rare terms' position lists, each
moved back by the term's offset in the phrase, are intersected; what is left are the few places
where the phrase may begin, and there its other words are compared.

All steps are DataFrame operations. Documents are dealt by id once, and their postings,
intersections and comparisons stay in the partition that holds the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reptier.llm.common import broadcast_up_to, id_and_text, lower_ascii, read_documents, saved

WINDOW = 13
#: A document is contaminated when at least one in so many of its words is hit.
HIT_SHARE = 20
#: Terms of a phrase whose position lists are intersected before its words are compared.
RARE_TERMS = 2
#: Phrases and terms are broadcast up to so many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    separators = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    return F.filter(F.split(lower_ascii(text), separators), lambda w: w != "")


def benchmark_phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, phrase_id, phrase): every run of ``window`` words of each item's text, or all
    words of an item that has fewer; items without words have no phrase."""
    whole = items.select("item_id", words(F.coalesce("text", F.lit(""))).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (window - 1), F.lit(1)))
    return (whole.where(F.size("all") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda s: F.slice("all", s, window))).alias("phrase"))
            .distinct()
            .select("item_id", F.xxhash64("phrase").alias("phrase_id"), "phrase"))


def rare_terms(docs: DataFrame, phrases: DataFrame, terms: int = RARE_TERMS) -> DataFrame:
    """(term, offset, phrase_id, needed) for the ``terms`` rarest terms of each phrase whose terms
    all occur in ``docs``. ``needed`` is their number, less for a shorter phrase."""
    in_phrases = saved(phrases.select("phrase_id", "phrase").distinct()
                       .select("phrase_id", F.size("phrase").alias("length"), F.posexplode("phrase").alias("offset", "term")))
    vocabulary = broadcast_up_to(in_phrases.select("term").distinct(), BROADCAST_ROWS)
    counts = (docs.select(F.explode(words(F.col("text"))).alias("term")).join(vocabulary, "term")
              .groupBy("term").agg(F.count("*").alias("occurrences")))
    by_rarity = Window.partitionBy("phrase_id").orderBy("occurrences", "term", "offset")
    return (in_phrases.join(counts, "term")
            .withColumn("rank", F.row_number().over(by_rarity))
            .withColumn("present", F.count("*").over(Window.partitionBy("phrase_id")))
            .where((F.col("present") == F.col("length")) & (F.col("rank") <= terms))
            .select("term", "offset", "phrase_id", F.least("length", F.lit(terms)).alias("needed")))


def postings(dealt: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index of ``terms``: (doc_id, position) of each occurrence, with the
    columns of ``terms``."""
    return dealt.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term")).join(terms, "term")


def phrase_matches(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """(doc_id, n_words, matches): all documents, each with the places where a phrase stands, as
    an array of (begin, until, phrase_id) ordered by begin. ``phrases`` has phrase_id and phrase.

    Documents without words, and null texts, have no matches. Rows that share a doc_id, or have
    none, are told apart by their text; equal rows are reported once each.
    """
    docs = id_and_text(docs)
    rare = broadcast_up_to(saved(rare_terms(docs, phrases)), BROADCAST_ROWS)
    texts = broadcast_up_to(phrases.select("phrase_id", "phrase").distinct(), BROADCAST_ROWS)
    dealt = docs.withColumn("doc_key", F.xxhash64("doc_id", "text")).repartition("doc_key")
    begins = (dealt.select("doc_key", F.posexplode(words(F.col("text"))).alias("position", "term"))
              .join(rare, "term")
              .groupBy("doc_key", "phrase_id", (F.col("position") - F.col("offset")).alias("begin"))
              .agg(F.count_distinct("offset").alias("found"), F.first("needed").alias("needed"))
              .where((F.col("found") == F.col("needed")) & (F.col("begin") >= 0)))
    places = (begins.join(texts, "phrase_id")
              .groupBy("doc_key").agg(F.collect_list(F.struct("begin", "phrase_id", "phrase")).alias("places")))
    stands = lambda p: F.slice("words", p["begin"] + 1, F.size(p["phrase"])) == p["phrase"]
    match = lambda p: F.struct(p["begin"].alias("begin"), (p["begin"] + F.size(p["phrase"])).alias("until"),
                               p["phrase_id"].alias("phrase_id"))
    none = F.array().cast("array<struct<begin:int,until:int,phrase_id:bigint>>")
    return (dealt.join(places, "doc_key", "left").withColumn("words", words(F.col("text")))
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.coalesce(F.array_sort(F.transform(F.filter("places", stands), match)), none).alias("matches")))


def words_hit(matches: Column) -> Column:
    """How many words lie in at least one match; ``matches`` is ordered by begin."""
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("until"))
    step = lambda a, m: F.struct(
        (a["hit"] + F.greatest(m["until"] - F.greatest(m["begin"], a["until"]), F.lit(0))).alias("hit"),
        F.greatest(m["until"], a["until"]).alias("until"))
    return F.aggregate(matches, start, step, lambda a: a["hit"]).cast("long")


def proximity_matches(docs: DataFrame, queries: DataFrame, slop: int) -> DataFrame:
    """(query_id, doc_id, begin, until): for each query (query_id, text), the places where all its
    distinct terms stand within ``slop`` words more than their number, in any order. For each
    occurrence of the rarest term, the shortest place that holds it is reported."""
    docs = id_and_text(docs)
    terms = saved(queries.select("query_id", F.explode(F.array_distinct(words(F.coalesce("text", F.lit(""))))).alias("term")))
    found = saved(postings(docs, broadcast_up_to(terms, BROADCAST_ROWS)))
    sizes = terms.groupBy("query_id").agg(F.count("*").alias("terms"))
    rarest = (found.groupBy("query_id", "term").agg(F.count("*").alias("occurrences"))
              .groupBy("query_id").agg(F.min_by("term", F.struct("occurrences", "term")).alias("term")))
    anchors = found.join(rarest, ["query_id", "term"]).select("query_id", "doc_id", F.col("position").alias("anchor"))
    near = (anchors.join(sizes, "query_id").join(found, ["query_id", "doc_id"])
            .where(F.abs(F.col("position") - F.col("anchor")) < F.col("terms") + slop))
    place = ["query_id", "doc_id", "anchor", "terms"]
    begins = near.groupBy(*place).agg(F.collect_list(F.struct("position", "term")).alias("near")).select(
        *place, "near", F.explode("near.position").alias("begin")).where(F.col("begin") <= F.col("anchor"))
    first = (begins.select(*place, "begin", F.inline("near")).where(F.col("position") >= F.col("begin"))
             .groupBy(*place, "begin", "term").agg(F.min("position").alias("position")))
    until = F.greatest(F.max("position"), F.col("anchor")) + 1
    return (first.groupBy(*place, "begin").agg(F.count("*").alias("found"), until.alias("until"))
            .where((F.col("found") == F.col("terms")) & (F.col("until") - F.col("begin") <= F.col("terms") + slop))
            .groupBy(*place).agg(F.min(F.struct(F.col("until") - F.col("begin"), "begin", "until")).alias("shortest"))
            .select("query_id", "doc_id", "shortest.begin", "shortest.until"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, contaminated) of every document. Hit words lie inside
    an occurrence of 13 consecutive words of an item, or of a whole shorter item; a document is
    contaminated when they are at least a twentieth of its words."""
    phrases = saved(benchmark_phrases(items))
    matches = phrase_matches(docs, phrases)
    owners = (phrases.where(F.col("item_id").isNotNull()).groupBy("phrase_id")
              .agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))
    held = saved(matches.select("doc_id", "n_words", words_hit(F.col("matches")).alias("n_hit"),
                                F.array_distinct(F.col("matches.phrase_id")).alias("phrase_ids")))
    plain = held.where(F.size("phrase_ids") == 0).withColumn("item_ids", F.array().cast("array<string>"))
    hit = (held.where(F.size("phrase_ids") > 0).withColumn("row", F.monotonically_increasing_id())
           .withColumn("phrase_id", F.explode("phrase_ids"))
           .join(broadcast_up_to(owners, BROADCAST_ROWS), "phrase_id", "left")
           .groupBy("row", "doc_id", "n_words", "n_hit")
           .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids")))
    columns = ["doc_id", "n_words", "n_hit", "item_ids"]
    return (plain.select(columns).unionByName(hit.select(columns))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words"))))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words, items and the verdict for every document of a corpus."""
    found = contamination(read_documents(spark, root), read_documents(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
