"""Jobs that run each operator with its production settings on the input tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from quayside.llm.chat.audit import compute_conversation_digests
from quayside.llm.chat.formatting import build_chat_examples, format_turns
from quayside.llm.decontamination.leaks import detect_contamination
from quayside.llm.html.consensus import extract_main_text
from quayside.llm.language_model.katz import fit_katz
from quayside.llm.licenses.scan import scan_licenses
from quayside.llm.licenses.templates import COMMON_NAMES, TEMPLATES
from quayside.llm.near_duplicates.groups import find_near_duplicate_groups
from quayside.llm.neighbours.index import build_index
from quayside.llm.packing.sequences import pack_pieces, tokenize_into_pieces
from quayside.llm.repeats.removal import find_repeats
from quayside.llm.toxicity.classifier import ToxicityModel, fit_toxicity
from quayside.sources.tables import load_table


def default_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in `fold`, based on the CRC-32 of `doc_id` as a string. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier, holding out a fifth of the labels for evaluation."""
    return fit_toxicity(docs, labels.filter(~in_fold(0, 5)))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        load_table(spark, data_dir, "documents"), default_tokenizer_path(tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicated spans (100+ bytes seen earlier) and a digest of the deduplicated text."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return find_repeats(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(load_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document. The baseline columns cover only the four most common licence names."""
    base_template_ids = [TEMPLATES.index(name) for name in COMMON_NAMES]
    return (
        scan_licenses(load_table(spark, data_dir, "documents"))
        .withColumn(
            "base",
            F.filter("spans", lambda span: span["template"].isin(base_template_ids)),
        )
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.start").alias("first_word"),
            array_max("base.start").alias("last_word"),
            array_join(sort_array(array_distinct("base.label")), ",").alias(
                "base_labels"
            ),
            array_join("labels", ",").alias("labels"),
            "score",
        )
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag whether its label was held out of training."""
    docs = load_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, load_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", in_fold(0, 5).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching benchmark items."""
    return detect_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a similarity threshold of 0.75."""
    return find_near_duplicate_groups(load_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20, excluding self-matches."""
    vectors = load_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 20 == 0), k=20)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-likelihood under a language model trained on six of seven folds."""
    docs = load_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_katz(docs.filter(~held_out))
    train_tokens = lit(model.constants.tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return model.score(docs).select(*columns)


def build_chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations with the instruction template and compute a digest of each from the formatted output."""
    return compute_conversation_digests(build_chat_examples(format_turns(turns)))
