"""Pipeline that converts raw documents into training-ready token files.

Filters out toxic documents, removes near duplicates, then drops benchmark-contaminated documents.
The remaining documents are mixed into a curriculum and written as token ids in that order.

Every stage takes a session, the previous stage's output and the table directory. Each output is
materialized as Parquet in shared storage, so losing an executor recomputes at most one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from siteops.llm import mixing, tables
from siteops.llm.decontamination import Decontaminator
from siteops.llm.frames import materialize_and_cleanup
from siteops.llm.jaccard_join import JaccardJoin
from siteops.llm.pieces import read_tokenizer
from siteops.llm.token_store import TokenStore, stored_order
from siteops.llm.toxicity import ToxicityModel
from siteops.session import build_session
from siteops.storage.scratch import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop toxic documents."""
    training_data = tables.read_documents(spark, sf_dir), tables.read_training_labels(
        spark, sf_dir
    )
    return ToxicityModel.fit(*training_data).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles (Jaccard >= 0.8), keeping the smallest id per cluster."""
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return Decontaminator(tables.read_benchmark(spark, sf_dir)).drop_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order documents for training, using each up to three times and dropping any with no words."""
    sizes = mixing.measure(docs)
    schedules = mixing.assign_cyclic_schedules(sizes, tables.SCHEDULES)
    return mixing.Curriculum.plan(sizes, schedules).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write token files in stored row order and return checksums of the written data."""
    store = TokenStore(spark, token_dir or new_scratch_path(spark, "tokens"))
    store.write(
        docs,
        read_tokenizer(tables.TOKENIZER),
        tables.EOS_TOKEN_ID,
        order=stored_order(docs),
    )
    return store.checksums()


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return one row per occurrence in the training stream.

    Token files are written to ``token_dir``, which defaults to a new directory in shared storage.
    """
    docs = tables.read_documents(spark, sf_dir)
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
    return materialize_and_cleanup(write_stage(spark, docs, sf_dir, token_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("tokens", help="new folder for the token files")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.tokens).orderBy("start").show()
