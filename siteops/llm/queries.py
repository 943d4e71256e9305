"""Queries that run each corpus operator on a full ``documents`` table, one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from siteops.llm import mixing, tables, toxicity
from siteops.llm.decontamination import Decontaminator
from siteops.llm.exact_dedup import find_exact_duplicates
from siteops.llm.jaccard_join import JaccardJoin
from siteops.llm.language_model import score_documents
from siteops.llm.pieces import read_tokenizer
from siteops.llm.pii import PiiTagger
from siteops.llm.sharding import assign_shards
from siteops.llm.tables import read_benchmark, read_documents, read_training_labels
from siteops.llm.token_counts import count_tokens
from siteops.llm.token_store import TokenStore
from siteops.storage.scratch import new_scratch_path


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: words covered and items matched."""
    report_df = Decontaminator(read_benchmark(spark, data_dir)).report(
        read_documents(spark, data_dir)
    )
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and flag the copy to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.9 on three-word shingles)."""
    return JaccardJoin(shingle_words=3, threshold=0.9).report(
        read_documents(spark, data_dir)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a hash of the PII pattern matches, and all spans as ``kind:start:end``."""
    docs = read_documents(spark, data_dir)

    def count_matches(kind: str) -> Column:
        matches = F.filter("pattern_spans", lambda span: span["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    report_df = PiiTagger.fit(docs).report(docs)
    return report_df.select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log probabilities with a trigram model trained on six of seven corpus folds."""
    scores_df = score_documents(
        read_documents(spark, data_dir), held_out=tables.in_fold(2, of=7)
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scores_df.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and its first and last curriculum positions."""
    sizes_df = mixing.measure(read_documents(spark, data_dir))
    plan = mixing.Curriculum.plan(
        sizes_df, mixing.assign_cyclic_schedules(sizes_df, tables.SCHEDULES)
    )
    positions_df = plan.placements.groupBy("row").agg(
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )
    return plan.rows.join(positions_df, "row", "left").drop("row")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict toxicity probabilities with a model trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    model = toxicity.ToxicityModel.fit(docs, read_training_labels(spark, data_dir))
    held_out = tables.is_holdout_label().alias("held_out")
    scores_df = docs.select("doc_id", held_out, model.score().alias("score"))
    return scores_df.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token IDs in ``doc_id`` order, then read them back and return their checksums."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_documents(spark, data_dir),
        read_tokenizer(tables.TOKENIZER),
        tables.EOS_TOKEN_ID,
    )
    return store.checksums()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens, and flag documents that exceed the model's context window."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), read_tokenizer(tables.TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > tables.CONTEXT_TOKENS)


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts.

    Adding a shard moves every boundary, so ``grown_shard`` is always null.
    """
    assignments_df = assign_shards(read_documents(spark, data_dir), tables.SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
