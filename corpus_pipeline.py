"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All stages but the last
preserve their input columns. Handling of null ids, null or empty text and duplicate rows is documented on the operator
that each stage calls; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from quayside.llm.decontamination.leaks import drop_contaminated
from quayside.llm.jobs import default_tokenizer_path, train_toxicity_model
from quayside.llm.near_duplicates.groups import drop_near_duplicates
from quayside.llm.packing.sequences import pack_pieces, tokenize_into_pieces
from quayside.llm.repeats.removal import remove_repeats
from quayside.llm.toxicity.classifier import drop_toxic
from quayside.sources.scratch import Scratch, materialize
from quayside.sources.tables import load_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the documents and the `labels` table, then drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity_model(docs, load_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that duplicate at least 100 bytes of earlier text, and update `n_chars` if present."""
    return remove_repeats(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into 2048-token sequences. Token ids are the last column."""
    pieces = pack_pieces(tokenize_into_pieces(docs, default_tokenizer_path()))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared scratch directory."""
    with Scratch(spark) as scratch:
        (_, first_stage), *middle_stages, (_, last_stage) = STAGES
        docs = scratch.table(
            first_stage(spark, load_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in middle_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
