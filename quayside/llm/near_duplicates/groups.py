"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a b-bit MinHash signature per document and deduplicate documents with identical shingle sets.
2. Bucket the signatures with the Hamming join.
3. Compare each document with its leader, the most central document in its buckets. This resolves a large cluster of
   near-duplicates with one comparison per document.
4. Split buckets that are still oversized into candidate families, without separating any similar pair.
5. Generate and verify all remaining candidate pairs within the Hamming distance threshold.
6. Compute connected components over the verified edges.

All comparisons use the full shingle sets. Texts are shuffled in packs of related documents, once per pair of packs
rather than once per pair of documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    crc32,
    flatten,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from quayside.llm.common.arrays import factorize
from quayside.llm.common.batches import to_binary_column, flatten_list_column
from quayside.llm.common.frames import (
    map_groups,
    map_text_batches,
    per_key,
    select_texts,
    scratch_workspace,
)
from quayside.llm.near_duplicates.families import assign_candidate_families
from quayside.llm.near_duplicates.hamming import (
    HammingJoin,
    distance_threshold,
    split_buckets,
    find_mixed_buckets,
)
from quayside.llm.near_duplicates.shingles import ShingleSets
from quayside.operators.components import connected_components
from quayside.sources.scratch import Scratch, materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection."""

    percent: int = 75
    shingle_words: int = 5
    permutations: int = 128
    bits: int = 16
    chunk_errors: int = 1
    # False negative rate: the probability that a pair exactly `percent` similar exceeds the distance threshold.
    # It drops steeply at higher similarities.
    miss_rate: float = 1e-5
    # These three only affect how work is partitioned: signatures per bucket block, bytes of text per pack, and the
    # number of unresolved documents above which a bucket is oversized.
    tile_rows: int = 512
    pack_bytes: int = 1 << 20
    crowd_rows: int = 2048

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and 0 < self.bits <= 16 and self.shingle_words > 0
        ):
            raise ValueError(
                "percent must be 1 to 100, bits 1 to 16, and shingle_words positive."
            )

    def hamming_join(self) -> HammingJoin:
        """Build a Hamming join with a distance threshold derived from `percent` and `miss_rate`."""
        max_distance = distance_threshold(
            self.permutations, self.percent / 100, self.miss_rate
        )
        return HammingJoin(
            self.permutations, max_distance, self.chunk_errors, self.tile_rows
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the group's minimum id) and a `kept` flag for each document.

    Words are split on ASCII whitespace, with A-Z lowercased. Null or blank text has no shingles and matches nothing.
    Rows with the same id are treated as one document, represented by the text with the most shingles. Rows with a null
    id match nothing, have a null component and are kept. Other columns are ignored.
    """
    texts = select_texts(docs).withColumn("variant", crc32("text"))
    with scratch_workspace(docs.sparkSession) as scratch:
        schema = "doc_id long, n_shingles long, digest binary, variant long, signature binary"
        sketches = scratch.table(
            map_text_batches(texts, partial(_compute_signatures, config), schema)
        )
        doc_sketches = (
            sketches.filter(col("doc_id").isNotNull())
            .groupBy("doc_id")
            .agg(
                F.max(struct("n_shingles", "digest", "variant", "signature")).alias(
                    "sketch"
                )
            )
            .select("doc_id", "sketch.*")
        )
        distinct_sets = scratch.table(
            doc_sketches.filter(col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min(struct("doc_id", "variant", "signature")).alias("first"))
            .select("digest", "first.*")
        )
        roots = connected_components(_links(distinct_sets, texts, config, scratch))
        components = distinct_sets.join(
            roots, col("doc_id") == col("node"), "left"
        ).select("digest", coalesce("root", "doc_id").alias("root"))
        null_id_sketches = sketches.filter(col("doc_id").isNull())
        return materialize(
            doc_sketches.join(components, "digest", "left")
            .unionByName(null_id_sketches, allowMissingColumns=True)
            .select(
                "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
            )
            .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicate_groups` marks as kept, preserving all columns.

    Rows with the same id are deduplicated by keeping the longest text. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, config).filter(~col("kept")).select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    text = col("row.text").cast("string")
    length_window = Window.partitionBy("doc_id").orderBy(
        octet_length(text).desc(), crc32(text)
    )
    return (
        rows.filter(col("doc_id").isNotNull())
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("place", row_number().over(length_window))
        .filter(col("place") == 1)
        .select("row.*")
        .union(docs.filter(col("doc_id").isNull()))
    )


def _compute_signatures(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    sets = ShingleSets(batch["text"], similarity.shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sets.sizes,
        "digest": to_binary_column(sets.digests()),
        "variant": batch["variant"],
        "signature": to_binary_column(
            sets.signatures(similarity.permutations, similarity.bits)
        ),
    }


def _links(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return (`node`, `other`) edges with the same connected components as the graph of all similar pairs."""
    hamming_join = similarity.hamming_join()
    buckets = scratch.table(hamming_join.shared_buckets(sets))
    members = scratch.table(
        _assign_leaders(buckets)
        .join(sets.drop("digest"), "doc_id")
        .join(texts, ["doc_id", "variant"])
        .drop_duplicates()
    )
    packed = scratch.table(_assign_packs(members, similarity.pack_bytes))

    followers = packed.filter(col("doc_id") != col("leader")).select(
        col("pack").alias("task"), "doc_id", "leader"
    )
    leaders = followers.groupBy("task", col("leader").alias("doc_id")).agg(
        collect_list("doc_id").alias("partners")
    )
    tasks = leaders.unionByName(followers.drop("leader"), allowMissingColumns=True)
    leader_edges = _verify_candidates(tasks, members, similarity, scratch)

    labelled = packed.join(
        leader_edges, col("doc_id") == col("other"), "left"
    ).withColumn("label", coalesce("node", "doc_id"))
    oversized = scratch.table(
        find_mixed_buckets(buckets, labelled).filter(
            col("others") > similarity.crowd_rows
        )
    )
    if not oversized.isEmpty():
        buckets = scratch.replace(
            buckets, _split_oversized_buckets(buckets, oversized, members, similarity)
        )
    return leader_edges.union(
        _verify_candidates(
            hamming_join.close_pairs(buckets, labelled), members, similarity, scratch
        )
    )


def _split_oversized_buckets(
    buckets: DataFrame,
    oversized: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Split each `oversized` bucket by candidate family, leaving the other buckets unchanged."""
    oversized_entries = buckets.join(oversized, "bucket", "left_semi")
    docs = members.select("doc_id", "text").join(
        oversized_entries.select("doc_id").distinct(), "doc_id"
    )
    with_families = oversized_entries.join(
        assign_candidate_families(docs, similarity.percent, similarity.shingle_words),
        "doc_id",
    )
    return (
        buckets.join(oversized, "bucket", "left_anti")
        .select("bucket", "doc_id")
        .union(split_buckets(with_families, "family"))
    )


def _assign_leaders(buckets: DataFrame) -> DataFrame:
    """Assign each document a `leader`: the member of its buckets with the largest total bucket size."""
    weights = buckets.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    bucket_leaders = per_key(
        buckets.join(weights, "doc_id"),
        "bucket",
        best=F.max(struct("weight", "doc_id")),
    )
    return (
        buckets.join(bucket_leaders, "bucket")
        .groupBy("doc_id")
        .agg(F.max("best")["doc_id"].alias("leader"))
    )


def _assign_packs(members: DataFrame, pack_bytes: int) -> DataFrame:
    """Hash-partition each leader's documents into packs of about `pack_bytes` of text."""
    pack_counts = per_key(
        members, "leader", packs=ceil(F.sum(octet_length("text") + 1024) / pack_bytes)
    )
    pack_id = xxhash64("leader", pmod(xxhash64("doc_id"), col("packs")))
    return members.join(pack_counts, "leader").select(
        "doc_id", "leader", "signature", pack_id.alias("pack")
    )


def _verify_candidates(
    tasks: DataFrame, members: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Compare each `doc_id` in a `task` with its `partners` and return edges that span the similar pairs.

    The edges are materialized immediately because a retried task may span the same pairs with different edges.
    """
    candidate_lists = tasks.groupBy("task", "doc_id").agg(
        flatten(collect_list("partners")).alias("partners")
    )
    rows = candidate_lists.join(members.select("doc_id", "text"), "doc_id")
    return scratch.table(
        map_groups(
            rows,
            "task",
            partial(_verify_batch, similarity),
            "node long, other long",
            1024,
        )
    )


def _verify_batch(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[dict]:
    unique_indices, doc_codes = factorize(batch["doc_id"].to_numpy())
    doc_ids = batch["doc_id"].to_numpy()[unique_indices]
    candidate_ids, offsets = flatten_list_column(batch["partners"])
    sets = ShingleSets(batch["text"].take(unique_indices), similarity.shingle_words)
    left = np.repeat(doc_codes, np.diff(offsets))
    is_edge = sets.similar(
        left, np.searchsorted(doc_ids, candidate_ids), similarity.percent
    )
    yield {"node": doc_ids[left[is_edge]], "other": candidate_ids[is_edge]}
