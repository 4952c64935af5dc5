"""Tests for exact licence name counts and fuzzy matching of licence notices."""

from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.jobs import document_licenses
from quayside.llm.licenses.automaton import SuffixAutomaton
from quayside.llm.licenses.scan import scan_licenses
from quayside.llm.licenses.templates import NOTICES
from quayside.statements import load_statement
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, run_sql, table

SEQUENCE = st.lists(st.integers(0, 2), max_size=12)


@given(
    st.lists(SEQUENCE, min_size=1, max_size=4), st.lists(st.integers(0, 3), max_size=20)
)
def test_matching_statistics_equal_brute_force(sequences, tokens):
    def find_match_ends(pattern):
        positions = (
            (seq_id, end)
            for seq_id, seq in enumerate(sequences)
            for end in range(len(pattern), len(seq) + 1)
        )
        return [
            (seq_id, end)
            for seq_id, end in positions
            if sequences[seq_id][end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for stop, (state, length) in enumerate(automaton.matching_statistics(tokens), 1):
        assert length == max(
            size
            for size in range(stop + 1)
            if find_match_ends(tokens[stop - size : stop])
        )
        assert not length or automaton.ends[state] == find_match_ends(
            tokens[stop - length : stop]
        )


def test_detects_edited_notices_in_comment_lines(spark):
    rows = []
    for doc_id, notice in enumerate(NOTICES):
        words = notice.text.upper().split()
        words[8:9] = ["made", "up", "words"]
        rows.append(
            (
                doc_id,
                f"{prose(doc_id, 50)}\n" + "\n# ".join(words) + f"\n{prose(-1, 50)}",
            )
        )
    for row in scan_licenses(table(spark, rows)).collect():
        (span,) = (span for span in row.spans if not span.is_name)
        assert row.labels == [NOTICES[row.doc_id].label] and 0.9 < row.score < 1
        assert (span.start, span.stop, span.template_start) == (50, row.n_words - 50, 0)


def test_returns_one_span_per_notice_and_ignores_fragments(spark):
    notice = NOTICES[0].text
    rows = [
        (1, f"{notice} {notice}"),
        (2, notice[:80]),
        (None, f"{prose(1, 30_000)} {notice}"),
        (2, notice[:80]),
    ]
    result = scan_licenses(table(spark, rows)).select(
        "doc_id", "spans.coverage", "score"
    )
    assert_same_rows(
        result, [(1, [1.0, 1.0], 1.0), (2, [], 0.0), (2, [], 0.0), (None, [1.0], 1.0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [])).isEmpty()


def test_name_counts_match_reference_sql(spark, samples, tmp_path):
    names = ["CC BY-NC cc_by cc cc by", "MIT", "License", "mit licenseé"]
    names.append("GNU General\nPublic License; the Apache license")
    table(spark, enumerate([*EDGE_CASE_TEXTS, *names])).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for folder in (str(tmp_path), f"{samples}/sf0.01"):
        expected = run_sql(
            folder, load_statement(document_licenses, "license_name_counts")
        )
        assert_same_rows(
            document_licenses(spark, folder).drop("labels", "score"), expected
        )
