"""End-to-end tests that each corpus pipeline stage processes the previous stage's output. All texts are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm.jobs import default_tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.corpus import replace_random_words, prose, table


def write_inputs(spark, folder, documents, labels, benchmark_items):
    rows = [
        (doc_id, text, "en", None, text and len(text) or 0)
        for doc_id, text in documents
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    table(spark, rows, schema).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_only_clean_text_is_packed(spark, tmp_path):
    passage = prose(-1000, 60)
    benchmark_text = prose(-2000, 40)
    clean = {doc_id: prose(doc_id, 150) for doc_id in range(60)}
    clean |= {
        60: None,
        61: "",
        62: prose(62, 5000),
        63: f"{prose(63, 150)}[{passage}]",
        None: "no id",
    }
    toxic = {doc_id: f"{prose(doc_id, 50)} stupid scum" for doc_id in range(100, 115)}
    overlapping = {
        200: clean[1],
        201: replace_random_words(clean[2], 0, 2),
        202: f"{prose(202, 150)}({passage})",
        203: f"See: {benchmark_text}",
    }
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*range(30), *range(100, 110)]
    ]
    folder = write_inputs(
        spark,
        tmp_path,
        [*(clean | toxic | overlapping).items(), (5, clean[5])],
        labels,
        [(1, benchmark_text)],
    )

    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, folder).orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    decode = Tokenizer.from_file(default_tokenizer_path()).decode
    expected = {doc_id: text or "" for doc_id, text in clean.items()} | {
        202: f"{prose(202, 150)}()"
    }
    assert_same_rows(
        [(doc_id, decode(tokens[:-1])) for doc_id, tokens in tokens_by_doc.items()],
        expected.items(),
    )


def test_empty_input_returns_no_rows_and_preserves_schema(spark, tmp_path):
    folder = write_inputs(spark, tmp_path, [], [], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = [stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
