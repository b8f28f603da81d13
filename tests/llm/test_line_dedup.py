"""Test boundary conditions for cross-document line deduplication."""

from tallyspan.llm.line_dedup import drop_shared_lines
from tests.helpers import multiset, rows
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, with_conflicting_columns

LINE = "é" + "x" * 39


def test_deduplication_requires_forty_code_points_and_five_documents(spark):
    short, rare = LINE[:-1], "y" * 40
    texts = [f"{short}\n{LINE}\n{rare}\n{rare}"] * 4 + [f"{LINE}\n{short}\n{LINE}"]
    assert rows(
        drop_shared_lines(documents(spark, texts)), "text", "n_lines", "n_dropped"
    ) == multiset(*[(f"{short}\n{rare}\n{rare}", 4, 1)] * 4, (texts[-1], 3, 0))


def test_matching_ignores_only_ascii_case_and_ascii_whitespace(spark):
    variants = [f"\t{LINE}\r", "é" + "X" * 39, LINE.upper(), f"\xa0{LINE}", LINE]
    cleaned = drop_shared_lines(documents(spark, variants), min_docs=2)
    assert rows(cleaned, "doc_id", "text") == multiset(
        (0, ""), (1, ""), *list(enumerate(variants))[2:]
    )


def test_duplicate_or_null_ids_count_as_one_document_but_remain_separate_rows(spark):
    records = [
        (1, f"a\n{LINE}"),
        (1, f"a\n{LINE}"),
        (1, f"{LINE}\nb"),
        (None, LINE),
        (2, LINE),
    ]
    docs = with_conflicting_columns(documents(spark, [*records, (3, None)]))
    cleaned = drop_shared_lines(docs, min_docs=3)
    assert rows(cleaned, "doc_id", "text") == multiset(
        (1, "a"), (1, "a"), (1, "b"), (None, ""), (2, LINE), (3, "")
    )
    assert set(rows(cleaned, *CONFLICTING_COLUMNS)) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }
    assert drop_shared_lines(docs, min_docs=4).filter("n_dropped > 0").isEmpty()


def test_preserves_line_order_in_large_document(spark):
    numbers = [str(n) for n in range(100_000)]
    docs = documents(spark, [f"\n{LINE}\n".join(numbers), LINE])
    assert rows(drop_shared_lines(docs, min_docs=2), "text") == multiset(
        ("\n".join(numbers),), (LINE,)
    )
