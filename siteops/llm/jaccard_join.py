"""Exact Jaccard self-join on word shingles, using a token-group matrix.

The matrix follows Li, Yu and Koudas, *LES3: Learning-based Exact Set Similarity Search* (2021),
with MinHash instead of a learned partitioning. A token is the 64-bit hash of a shingle, and a link
is a pair of sets that meets the similarity threshold.

1. Compute each token's document frequency. Tokens unique to one document cannot match, so they
   only contribute to that document's set size. Deduplicate identical sets.
2. Partition similar sets into groups of bounded size, each stored with its token union.
3. Generate candidates by prefix filtering. Linked sets share one of their rarest tokens (*probes*),
   so those matrix columns yield every group pair that may contain a link. Common passages yield
   no candidates.
4. Verify each candidate pair. A set's overlap with the other group's union bounds its similarity to
   every set in that group, so exact overlaps are computed only if the bound meets the threshold.
5. Compute connected components. Each verified pair emits one row per linked set, not per link.

No sampling or capping is applied, and exact duplicates add no cost. Counting all links in a family
of n distinct near-duplicates takes about (n / 1,000)^2 matrix products, distributed over the
cluster. Deduplication only needs the components, so it first compares a very large family's groups
against one hub group and then skips pairs of sets that are already connected. Its cost grows with
n times the number of remaining sets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from siteops.llm.arrays import (
    lengths_to_offsets,
    distinct_per_row,
    to_binaries,
    to_lists,
)
from siteops.llm.blocks import Block, count_in_corpus, map_blocks, store_blocks
from siteops.llm.components import connected_components
from siteops.llm.frames import (
    ROW_KEY,
    apply_keep_decisions,
    salted_left_join,
    get_shuffle_partitions,
    materialize_and_cleanup,
)
from siteops.llm.token_groups import GROUP_SCHEMA, TokenGroup, build_groups, link_groups
from siteops.llm.words import extend_hash, hash_shingles
from siteops.operators.parallelism import repartition_by_keys
from siteops.storage.scratch import temporary_folder

_PROFILE_SCHEMA = f"key {ROW_KEY}, digest binary, n_shingles long, n_probes long, tokens array<long>, family long"
# Chunk size for pairing groups that share a probe token.
_GROUPS_PER_PORTION = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text has no shingles and never
    matches. ``group_cells`` limits the memory per group and doesn't affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    group_cells: int = 1 << 22

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle must have a word"
            )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``n_shingles``, ``component_id`` and ``n_links`` (other rows matched).

        The component id is the smallest id in the row's connected component, including its own,
        and is null only if all those ids are null. Repeated rows match like any other duplicates.
        """
        component_id = col("first.key.doc_id").alias("component_id")
        labeled = self._join(docs, every_link=True)
        return labeled.select("key.doc_id", "n_shingles", component_id, "n_links")

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per connected component, choosing the smallest id (nulls last)."""
        is_canonical = col("key") == col("first.key")
        return apply_keep_decisions(
            docs,
            self._join(docs, every_link=False).select(
                "key", is_canonical.alias("kept")
            ),
        )

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _join(self, docs: DataFrame, every_link: bool) -> DataFrame:
        """Return each row's ``key``, size, component's ``first`` row and optional link count."""
        with temporary_folder(docs.sparkSession, "jaccard") as temp_dir:
            blocks = store_blocks(docs, temp_dir)
            counts = materialize_and_cleanup(
                count_in_corpus(blocks, lambda block: self._token_sets(block)[1]),
                temp_dir,
            )
            blocks_with_counts = blocks.join(counts, "block", "left")
            profiles = materialize_and_cleanup(
                map_blocks(blocks_with_counts, self._profile, _PROFILE_SCHEMA), temp_dir
            )
            sets = materialize_and_cleanup(_distinct_sets(profiles), temp_dir)
            labeled = _label_rows(
                profiles, sets, self._links(sets, every_link, temp_dir), temp_dir
            )
            return materialize_and_cleanup(
                labeled if every_link else labeled.drop("n_links")
            )

    def _links(self, sets: DataFrame, every_link: bool, temp_dir: str) -> DataFrame:
        """Find all links between distinct sets, or a subset with the same connected components."""
        groups = self._groups(
            sets.withColumn("component", lit(None).cast("binary")), temp_dir
        )
        matrix = _build_probe_matrix(groups, temp_dir)
        hot_probes = matrix.where(col("groups") > _GROUPS_PER_PORTION)
        if every_link or hot_probes.isEmpty():
            return materialize_and_cleanup(
                self._open(groups, self._candidate_pairs(matrix)), temp_dir
            )

        hub_links = materialize_and_cleanup(
            self._open(groups, _pairs_with_hubs(hot_probes)), temp_dir
        )
        groups = self._groups(_with_components(sets, hub_links, temp_dir), temp_dir)
        matrix = materialize_and_cleanup(
            _mark_dominant_component(_build_probe_matrix(groups, temp_dir)), temp_dir
        )
        return hub_links.union(
            materialize_and_cleanup(
                self._open(groups, self._candidate_pairs(matrix)), temp_dir
            )
        )

    def _token_sets(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        offsets, words = block.words()
        starts, tokens = hash_shingles(offsets, words, self.shingle_words)
        return distinct_per_row(np.searchsorted(starts, offsets), tokens)

    def _profile(self, block: Block) -> dict:
        """Summarize each document's set, listing its shared tokens (rarest first) if it can match.

        A family is a bucket keyed on two MinHash values: the lowest and the highest token. Tokens
        far below the document's median frequency are ignored, because they reflect its edits
        rather than the content it duplicates.
        """
        offsets, tokens = self._token_sets(block)
        frequencies = np.empty(0, np.int64)
        if len(tokens):
            frequencies = block.totals()[np.unique(tokens, return_inverse=True)[1]]
        sizes = np.diff(offsets)
        n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
        threshold = self._exact_threshold
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        n_probes = np.where(sizes > 0, np.maximum(n_shared - min_overlap + 1, 0), 0)

        shared_tokens = [tokens[:0]]
        minhashes = np.zeros((len(sizes), 2), np.uint64)
        for doc in np.flatnonzero(n_probes):
            span = slice(offsets[doc], offsets[doc + 1])
            frequency_order = np.argsort(frequencies[span], kind="stable")
            shared_tokens.append(tokens[span][frequency_order[-n_shared[doc] :]])
            median = frequencies[span][frequency_order[len(frequency_order) // 2]]
            minhashes[doc] = tokens[span][frequencies[span] >= max(2, median / 2)][
                [0, -1]
            ]
        shared_offsets = lengths_to_offsets(n_shared * (n_probes > 0))
        return {
            "key": block.keys(),
            "digest": [
                xxhash.xxh3_128_digest(tokens[a:b])
                for a, b in pairwise(offsets.tolist())
            ],
            "n_shingles": sizes,
            "n_probes": n_probes,
            "tokens": to_lists(
                shared_offsets, np.concatenate(shared_tokens).view(np.int64)
            ),
            "family": extend_hash(*minhashes.T).view(np.int64),
        }

    def _groups(self, sets: DataFrame, temp_dir: str) -> DataFrame:
        """Build groups within each family, splitting large families and batching small ones."""
        max_cells = self.group_cells
        tokens_per_bundle = max(1, self.group_cells // 4)
        total_tokens = sets.agg(F.sum("n_shingles")).first()[0] or 0
        n_bundles = max(
            math.ceil(total_tokens / tokens_per_bundle),
            2 * get_shuffle_partitions(sets),
        )
        large_families = (
            sets.groupBy("family")
            .agg(ceil(F.sum("n_shingles") / tokens_per_bundle).alias("parts"))
            .where(col("parts") > 1)
        )
        salt = pmod(xxhash64("digest"), coalesce("parts", lit(1)))

        def build_bundle_groups(bundle: pa.Table) -> pa.Table:
            sort_keys = [
                (name, "ascending") for name in ("family", "n_shingles", "digest")
            ]
            ordered = bundle.sort_by(sort_keys).combine_chunks().to_batches()[0]
            _, starts = np.unique(ordered["family"], return_index=True)
            families = (
                ordered[start:end] for start, end in pairwise([*starts, len(ordered)])
            )
            groups = [
                group
                for family in families
                for group in build_groups(family, max_cells)
            ]
            return pa.Table.from_pylist(groups, GROUP_SCHEMA)

        token_groups = (
            sets.drop("first")
            .join(materialize_and_cleanup(large_families, temp_dir), "family", "left")
            .withColumn("family", xxhash64("family", salt))
            .withColumn("bundle", pmod("family", lit(n_bundles)))
            .groupBy("bundle")
            .applyInArrow(build_bundle_groups, from_arrow_schema(GROUP_SCHEMA))
        )
        return materialize_and_cleanup(
            token_groups.withColumn("group", monotonically_increasing_id()), temp_dir
        )

    def _candidate_pairs(self, matrix: DataFrame) -> DataFrame:
        """Pair groups that share a probe and pass the size filter, unless both are ``settled``."""
        group_info = struct("group", "min_size", "max_size", "settled")
        n_chunks = ceil(col("groups") / _GROUPS_PER_PORTION)
        chunk_id = pmod(xxhash64("group"), n_chunks).alias("portion")
        all_chunk_ids = explode(sequence(lit(0), n_chunks - 1)).alias("portion")
        left = matrix.where(~col("settled")).select(
            "token", chunk_id, group_info.alias("a")
        )
        right = matrix.select("token", all_chunk_ids, group_info.alias("b"))
        numerator, denominator = self._exact_threshold.as_integer_ratio()
        id_columns = "a.group", "b.group"
        return (
            left.join(right, ["token", "portion"])
            .where((col("a.group") < col("b.group")) | col("b.settled"))
            .where(col("a.max_size") * denominator >= col("b.min_size") * numerator)
            .where(col("b.max_size") * denominator >= col("a.min_size") * numerator)
            .select(
                least(*id_columns).alias("left_id"),
                greatest(*id_columns).alias("right_id"),
            )
            .distinct()
        )

    def _open(self, groups: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify each group pair, emitting a match (``reaches``) and link count per linked set."""
        contents = groups.select("group", "content")
        cross_pairs = pairs.join(contents.toDF("left_id", "left"), "left_id").join(
            contents.toDF("right_id", "right"), "right_id"
        )
        self_pairs = groups.where(col("n_members") > 1).select("group", "content")
        all_pairs = cross_pairs.unionByName(
            self_pairs.toDF("left_id", "left"), allowMissingColumns=True
        )
        threshold = self._exact_threshold

        def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = []
                for left_blob, right_blob in zip(batch["left"], batch["right"]):
                    left = TokenGroup.decode(left_blob.as_py())
                    right = (
                        TokenGroup.decode(right_blob.as_py())
                        if right_blob.is_valid
                        else left
                    )
                    matches += link_groups(left, right, threshold)
                if matches:
                    digests, neighbors, n_links = map(np.concatenate, zip(*matches))
                    offsets = np.arange(len(digests) + 1)
                    columns = [
                        to_binaries(offsets, digests),
                        to_binaries(offsets, neighbors),
                        n_links,
                    ]
                    yield pa.record_batch(columns, ["digest", "reaches", "n_links"])

        partitioned = repartition_by_keys(all_pairs, "left_id", "right_id").select(
            "left", "right"
        )
        return partitioned.mapInArrow(
            verify_pairs, "digest binary, reaches binary, n_links long"
        )


def _build_probe_matrix(groups: DataFrame, temp_dir: str) -> DataFrame:
    """Build matrix entries for shared probes; ``groups`` counts a probe's groups to compare."""
    group_columns = "group", "n_members", "min_size", "max_size", "component"
    entries = groups.select(*group_columns, explode("probes").alias("token"))
    # Tokens from a shared passage have identical matrix columns, so keep one representative.
    distinct_columns = (
        entries.groupBy("token")
        .agg(count("*").alias("groups"), bit_xor(xxhash64("group")).alias("pattern"))
        .where(col("groups") > 1)
        .groupBy("groups", "pattern")
        .agg(F.min("token").alias("token"))
        .select("token", "groups", lit(False).alias("settled"))
    )
    return materialize_and_cleanup(entries.join(distinct_columns, "token"), temp_dir)


def _pairs_with_hubs(matrix: DataFrame) -> DataFrame:
    """Pair each probe's largest group (the hub) with every other group sharing that probe."""
    largest_group = min_by("group", struct(-col("n_members"), "group"))
    hubs = matrix.groupBy("token").agg(largest_group.alias("left_id"))
    pairs = salted_left_join(matrix, hubs, "token", spread_by="group").where(
        "left_id != group"
    )
    return pairs.select("left_id", col("group").alias("right_id")).distinct()


def _with_components(sets: DataFrame, links: DataFrame, temp_dir: str) -> DataFrame:
    """Label linked sets with their current ``component`` and give each component its own family."""
    members = connected_components(links.select("digest", "reaches"), temp_dir)
    roots = members.select(col("root").alias("node"), "root").distinct()
    component = col("component")
    family = when(component.isNull(), col("family")).otherwise(xxhash64(component))
    labels = members.union(roots).toDF("digest", "component")
    return sets.join(labels, "digest", "left").withColumn("family", family)


def _mark_dominant_component(matrix: DataFrame) -> DataFrame:
    """Mark groups in each probe's most frequent component to skip comparisons among them."""
    has_component = col("component").isNotNull()
    dominant_components = (
        matrix.where(has_component)
        .groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(F.max(struct("count", "component")).alias("commonest"))
    )
    updates = {
        "settled": has_component & equal_null("component", "commonest.component"),
        "groups": col("groups") - coalesce("commonest.count", lit(0)),
    }
    marked = salted_left_join(
        matrix, dominant_components, "token", spread_by="group"
    ).withColumns(updates)
    return marked.where(col("groups") > 0).drop("commonest")


def _row_sort_key() -> Column:
    return struct(isnull("key.doc_id").alias("has_no_id"), "key")


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate sets that can match, recording their row count (``copies``) and ``first`` row."""
    set_columns = [
        first(name).alias(name)
        for name in ("n_shingles", "n_probes", "tokens", "family")
    ]
    return (
        profiles.where(col("n_probes") > 0)
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min(_row_sort_key()).alias("first"),
            *set_columns,
        )
    )


def _label_rows(
    profiles: DataFrame, sets: DataFrame, links: DataFrame, temp_dir: str
) -> DataFrame:
    """Join the link counts and components of the distinct sets back to the original rows."""
    roots = connected_components(links.select("digest", "reaches"), temp_dir).toDF(
        "digest", "root"
    )
    link_counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    sets = materialize_and_cleanup(
        sets.join(roots, "digest", "left")
        .join(link_counts, "digest", "left")
        .select(
            "digest",
            "first",
            coalesce("root", "digest").alias("root"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        ),
        temp_dir,
    )
    canonical_rows = sets.groupBy("root").agg(F.min("first").alias("first"))
    labels = salted_left_join(
        sets.drop("first"), canonical_rows, "root", spread_by="digest"
    )
    rows = profiles.select("key", "digest", "n_shingles")
    return salted_left_join(rows, labels, "digest", spread_by="key").select(
        "key",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("first", _row_sort_key()).alias("first"),
    )
