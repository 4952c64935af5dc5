"""Partition documents by prefix filtering (Chaudhuri et al., ICDE 2006) without separating any similar pair.

Documents that share long boilerplate have partly matching signatures, so they collide in the same buckets without being
similar. Rare shingles distinguish them. Each document's shingles are ranked by descending document frequency. Two
similar sets need a minimum overlap determined by their sizes, so their rarest shared shingle must be at least that far
down both rankings. Documents that are not connected by such shingles do not need to be compared.

This produces one row per shingle and never enumerates document pairs.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, greatest, lit, row_number

from quayside.llm.common.arrays import offsets_to_row_indices
from quayside.llm.common.frames import map_text_batches, per_key
from quayside.llm.near_duplicates.shingles import ShingleSets
from quayside.operators.components import connected_components


def assign_candidate_families(
    docs: DataFrame, threshold_percent: int, shingle_words: int
) -> DataFrame:
    """Assign each document a `family`, shared by any two documents at least `threshold_percent` similar.

    `docs` must have one row per `doc_id` and a `text` column.
    """
    shingles = map_text_batches(
        docs,
        partial(_explode_shingles, shingle_words),
        "doc_id long, size long, shingle long",
    )
    shingle_stats = per_key(
        shingles,
        "shingle",
        holders=count("*"),
        first_holder=F.min("doc_id"),
        least_size=F.min("size"),
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    # Lower bound on the union size: at best, a candidate shares every shingle up to this rank and is no larger than
    # the smallest document containing this shingle.
    min_union_size = col("size") + greatest(col("least_size") - col("place"), lit(0))
    roots = connected_components(
        shingles.join(
            shingle_stats.filter("holders > 1").hint("shuffle_hash"), "shingle"
        )
        .withColumn("place", row_number().over(frequency_window).cast("long"))
        .filter(100 * col("place") >= threshold_percent * min_union_size)
        .select(col("doc_id").alias("node"), col("first_holder").alias("other"))
    )
    docs_with_roots = docs.select("doc_id").join(
        roots, col("doc_id") == col("node"), "left"
    )
    return docs_with_roots.select("doc_id", coalesce("root", "doc_id").alias("family"))


def _explode_shingles(shingle_words: int, batch: pa.RecordBatch) -> dict:
    sets = ShingleSets(batch["text"], shingle_words)
    rows = offsets_to_row_indices(sets.offsets)
    return {
        "doc_id": batch["doc_id"].take(rows),
        "size": sets.sizes[rows],
        "shingle": sets.hashes.view("int64"),
    }
