"""Test that each stage applies its filter and keeps clean documents. All texts are synthetic."""

from hashlib import sha256

import pytest

import corpus_pipeline
from tallyspan.llm.bpe import decode_tokens
from tallyspan.llm.tables import TABLE_SCHEMAS
from tallyspan.sources.tables import table_path
from tests.helpers import multiset, make_df, rows
from tests.llm.corpus import TextGenerator, with_conflicting_columns


def test_pipeline_applies_every_stage_filter(spark, tmp_path):
    generator = TextGenerator()
    clean = [generator.text(200) for _ in range(8)]
    footer = generator.text(60)
    item = generator.text(30)
    texts = [f"{text}\n{footer}" for text in clean[:5]] + clean[5:]
    texts += [
        clean[0],
        f"{clean[6]} more",
        f"{generator.text(90)} {item}",
        "too short",
        None,
    ]
    texts += [f"{'spam ' * 200}\n{footer}"]
    tables = {"documents": list(enumerate(texts)), "benchmark": [(0, item)]}
    for name, records in tables.items():
        make_df(spark, records, TABLE_SCHEMAS[name]).write.parquet(
            table_path(tmp_path, name)
        )

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    expected = [*clean[:4], texts[4], *clean[5:]]
    assert rows(decode_tokens(encoded), "doc_id", "text") == multiset(
        *enumerate(expected)
    )
    digests = (sha256(text.encode()).hexdigest() for text in expected)
    assert rows(encoded, "doc_id", "decoded_sha256") == multiset(*enumerate(digests))


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [1, 1, None]),
        ("line_dedup", [1, 1, None, 2, 3]),
        ("jaccard_join", [1, None, 2, 3]),
        ("decontamination", [1, 1, None, 2, 3]),
    ],
)
def test_stages_preserve_columns_on_edge_case_rows(spark, odd_corpus, name, kept_ids):
    text = TextGenerator(9).text(80)
    records = [(1, text), (1, text), (None, text), (2, None), (3, "")]
    docs = with_conflicting_columns(make_df(spark, records, TABLE_SCHEMAS["documents"]))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus)
    assert result.dtypes == docs.dtypes
    assert rows(result, "doc_id", "row") == multiset(
        *((doc_id, "extra") for doc_id in kept_ids)
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
