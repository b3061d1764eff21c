"""Each operator applied to the stored tables: functions of (session, folder of the tables)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loanbook.llm import (conversation_trie, decontaminate, lexical_search, line_dedup, mixing, near_duplicates, outliers,
                          pseudonyms, quality_classifier, shards, token_files, toxicity, warc)
from loanbook.llm.storage import fresh_folder, table

SHARDS = 24
END_ID = 2


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and list the records by page."""
    pages = table(spark, folder, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    records = (warc.link_revisits(pages, "page_id", "payload")
               .withColumns({"record_id": warc.numbered_id("page_id"), "refers_to": warc.numbered_id("refers_to")})
               .withColumnRenamed("url", "target_uri"))
    files = warc.write_archives(records, fresh_folder(spark, "archives"), written_at="2024-01-01T00:00:00Z")
    read = warc.read_archives(files)
    full = F.col("record_type") == "response"
    return read.select(
        warc.id_number("record_id").alias("page_id"),
        F.when(full, F.length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", warc.id_number("refers_to").alias("refers_to"), "target_uri", "error")


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymize(table(spark, folder, "documents"), "text", key="corpus-2024")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into shards with the corpus's mixture of sources."""
    dealt = shards.interleave(table(spark, folder, "documents").select("doc_id", "source", "text"),
                              "source", "doc_id", SHARDS)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return dealt.select("doc_id", (F.length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
                        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept."""
    return outliers.judge_documents(table(spark, folder, "documents"))


def tokenize_documents(spark: SparkSession, folder: str, docs: DataFrame = None, order: Column = None) -> DataFrame:
    """Write the token ids of all documents to binary files, by id or in another order, and read them back."""
    docs = table(spark, folder, "documents") if docs is None else docs
    files = token_files.write_tokens(docs, "doc_id", "text", tokenizer_file(), END_ID, fresh_folder(spark, "tokens"),
                                     order=order)
    return token_files.read_tokens(files).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def find_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share a passage with the benchmark."""
    return decontaminate.find_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, in random order."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def classify_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document or line has."""
    return line_dedup.remove_repeated_lines(table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by models learned from four fifths of the labels."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item, by keywords."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def trace_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations, each rebuilt on the first turns of its group of twenty."""
    conv_id = F.col("conv_id")
    nodes, ends = conversation_trie.build_trie(
        table(spark, folder, "conversations"), base=conv_id - conv_id % 20,
        borrowed=F.crc32(conv_id.cast("string").cast("binary")) % 4, most_borrowed=3)
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return (nodes.join(conversation_trie.digest_members(ends), ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a classifier learned from two thirds of the labels."""
    return quality_classifier.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
