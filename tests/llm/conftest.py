"""Input table fixtures for the corpus queries."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyspan.llm.tables import TABLE_SCHEMAS
from tallyspan.llm.tasks import arrow_schema
from tallyspan.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator


def _write_tables(folder, **records):
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(records.get(name, []), arrow_schema(schema))
        pq.write_table(table, table_path(folder, name))
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write synthetic tables with null, empty, duplicate and very long texts."""
    generator = TextGenerator()
    footer = generator.text(12)
    item = generator.text(30)
    prose = [
        f"{generator.text(60)}\n {footer.upper() if n % 2 else footer}\r"
        for n in range(20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *prose,
        *EDGE_CASE_TEXTS,
        prose[0],
        f"{generator.text(30_000)} {item}",
    ]
    return _write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            {"doc_id": n - 5, "text": text, "lang": ["xx", None][n % 2]}
            for n, text in enumerate(texts)
        ],
        benchmark=[{"item_id": 1, "text": text} for text in (item, item, "", None)],
        labels=[{"doc_id": n, "toxic": [0, 1, None][n % 3]} for n in range(30, 60)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("empty_corpus"))
