"""From crawled documents to token files: filter, deduplicate, decontaminate, mix, encode.

``STAGES`` lists the steps in order. Each takes the session, the documents its predecessor kept
and the folder of the stored tables, and returns a DataFrame; all but the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from loanbook.llm import decontaminate, mixing, near_duplicates, outliers, queries
from loanbook.llm.storage import stored, table

ORDER_SEED = 1


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a base rule or are outliers of their language and source."""
    return outliers.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return decontaminate.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more; ``copy`` numbers a document's copies."""
    return mixing.mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids to binary files in random order, in which the copies of a document lie
    apart, and list each document's place in them."""
    return queries.tokenize_documents(spark, sf_dir, docs, F.xxhash64(F.lit(ORDER_SEED), "doc_id", "copy"))


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
