"""The corpus operators applied to the stored tables, each over whole tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import (bpe, collocations, line_dedup, minhash, mixing, neighbours, pieces, quality, sanitise, url_filter,
                           vector_groups)
from telemetra.llm import token_counts as token_counter
from telemetra.llm.common import small_batches, whole_text
from telemetra.sources.tables import read_table

#: Verdicts by host and path; the longest rule that fits decides.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]
#: Words in a host's name that put it on the block list.
HOST_WORDS = ["adult", "bets", "casino", "poker", "porn", "xxx"]
SOURCE_WEIGHTS = [5, 2, 1]


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by fixed rules and by cutoffs that labelled documents prove harmless."""
    return quality.judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"), ["doc_id"])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes that brings every source to its weighted share."""
    mixed = mixing.mix(read_table(spark, root, "documents"), ["doc_id"], SOURCE_WEIGHTS)
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))


def url_verdicts(spark: SparkSession, root: str, blocked: str | None = None) -> DataFrame:
    """Allow or block every page by the url rules, else by its host's record.

    `blocked` is the path of a Parquet table with a column `host`, such as a published block list.
    """
    listed = None if blocked is None else spark.read.parquet(blocked)
    return url_filter.judge_urls(read_table(spark, root, "pages"), ["page_id"], URL_RULES, HOST_WORDS, listed)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that occur earlier, alike or nearly alike."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select("doc_id", F.col("_lines").alias("n_lines"), F.col("_removed").alias("n_removed"), "text")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return minhash.near_duplicates(read_table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    spec = pieces.read_tokenizer("byte_bpe_50k.json", tokenizers)
    small_batches(spark)
    docs = read_table(spark, root, "documents")
    counted = docs.select("doc_id", F.octet_length(whole_text(F.col("text"))).cast("long").alias("n_bytes"),
                          token_counter.token_count(F.col("text"), spec).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document into token ids and back, with digests of both results."""
    spec = pieces.read_tokenizer("word_bpe_49k.json", tokenizers)
    ids = bpe.encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), spec)
    ids = ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    decoded = bpe.decode_ids(ids, spec)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with the words that would give it away."""
    found = sanitise.find_personal_data(read_table(spark, root, "documents"), ["doc_id"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [number(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicate vectors that each vector belongs to, and how many it is linked with."""
    return vector_groups.vector_groups(read_table(spark, root, "embeddings"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, root, "documents"))
