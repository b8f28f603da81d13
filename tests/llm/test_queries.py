"""Test the built-in corpus queries on sample, edge-case and empty tables."""

from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from tallyspan.llm import queries, queries_sql
from tallyspan.llm.tables import read_table
from tallyspan.llm.vocabularies import BYTE_BPE, read_vocabulary
from tests.helpers import rows
from tests.llm.corpus import assert_columns_match_sql, collect_by_id, in_fold


@pytest.mark.parametrize("tables", ["sample_tables", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.shared_line_removal, queries_sql.SHARED_LINE_REMOVAL, id="lines"
        ),
        pytest.param(
            queries.document_likelihoods, queries_sql.UNIGRAM_LIKELIHOODS, id="scores"
        ),
        pytest.param(
            queries.document_quality, queries_sql.WORD_AND_REPEAT_COUNTS, id="quality"
        ),
        pytest.param(
            queries.near_duplicates, queries_sql.NEAR_DUPLICATES, id="duplicates"
        ),
    ],
)
def test_query_matches_sql(spark, request, tables, query, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_columns_match_sql(query(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.contaminated_documents,
        queries.document_toxicity,
    ],
)
def test_returns_one_row_per_document(spark, request, tables, query):
    tables_dir = request.getfixturevalue(tables)
    docs = read_table(spark, tables_dir, "documents")
    assert rows(query(spark, tables_dir), "doc_id") == rows(docs, "doc_id")


@pytest.mark.parametrize("tables", ["sample_tables", "odd_corpus", "empty_corpus"])
def test_token_digests_match_tokenizers_library(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    tokenizer = Tokenizer.from_buffer(read_vocabulary(BYTE_BPE))
    expected = {}
    for doc_id, text, *_ in read_table(spark, tables_dir, "documents").collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[doc_id] = (
            doc_id,
            len(ids),
            *(sha256(t.encode()).hexdigest() for t in texts),
        )
    assert collect_by_id(queries.token_round_trip(spark, tables_dir)) == expected


def test_language_id_accuracy_on_held_out_documents(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.document_languages(spark, tables_dir).join(docs, "doc_id").collect()
    )
    assert all(row.held_out == in_fold(row.doc_id, 0, of=5) for row in predictions)
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large_tables):
    labels = read_table(spark, large_tables, "labels")
    scored = (
        queries.document_toxicity(spark, large_tables)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion = rows(scored, "toxic", "predicted")
    assert (
        confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[0, 1]) > 50
    )


def test_flags_only_documents_containing_benchmark_items(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    items = [
        row.text.lower() for row in read_table(spark, tables_dir, "benchmark").collect()
    ]
    docs = read_table(spark, tables_dir, "documents").collect()
    expected_ids = {
        doc.doc_id for doc in docs if any(item in doc.text.lower() for item in items)
    }
    flagged = queries.contaminated_documents(spark, tables_dir).filter("contaminated")
    assert set(collect_by_id(flagged)) == expected_ids != set()
