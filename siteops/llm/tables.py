"""Corpus table readers and settings for the built-in jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from siteops.sources.parquet import table_path

TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
CONTEXT_TOKENS = 512
SHARDS = 40
# Source weights at the start and end of training, averaging 5, 2 and 1. Weight shifts from the
# main sources to those reserved for late training.
SCHEDULES = [[6.0, 4.0], [2.0, 2.0], [0.0, 2.0]]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if its files are too few and small to use every core."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    parallelism = spark.sparkContext.defaultParallelism
    if (
        docs.rdd.getNumPartitions() <= parallelism
        and len(docs.inputFiles()) < parallelism
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels``, excluding the third held out for classifier evaluation."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~is_holdout_label()
    )


def is_holdout_label() -> Column:
    return in_fold(1, of=3)


def in_fold(fold: int, of: int) -> Column:
    """Check ``crc32(doc_id) % of == fold``, hashing the ID as a string. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
