"""Small test corpora. All texts are synthetic."""

import random
import zlib
from itertools import accumulate

import duckdb
import pytest

from tallyspan.llm.tables import TABLE_SCHEMAS
from tallyspan.sources.tables import table_path
from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two Words",
    "12 34 !!",
    "\x00 nul \x1c\x85\xa0 spaces\N{EM SPACE}that are none",
    "ÉCOLE école İstanbul \N{KELVIN SIGN} straße 帳票です 🙂🙂",
    "<|endoftext|> a\\b </turn> it's #*$%&|<>",
    "a b c d e f g h " * 3 + "\r\nsame\nsame\n \n \nsame\r",
    "x" * 5000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key salt row others block mark text_hash score kept target folder part".split()
)


class TextGenerator:
    """Generates text from random-syllable words with a Zipf-like frequency distribution."""

    def __init__(
        self, seed=0, syllables="ka lo mi nu pe ra si to vu we xa yo zi".split()
    ):
        self.random = random.Random(seed)
        words = (
            "".join(self.random.choices(syllables, k=n % 3 + 2)) for n in range(6000)
        )
        self.vocabulary = list(dict.fromkeys(words))
        self._odds = list(
            accumulate(1 / rank for rank in range(3, len(self.vocabulary) + 3))
        )

    def words(self, n_words):
        return self.random.choices(self.vocabulary, cum_weights=self._odds, k=n_words)

    def text(self, n_words):
        return " ".join(self.words(n_words))

    def edited(self, text, n_edits):
        """Return `text` with words randomly replaced, inserted or removed."""
        words = text.split()
        for _ in range(n_edits):
            pos = self.random.randrange(len(words) + 1)
            words[pos : pos + self.random.randint(0, 1)] = self.words(
                self.random.randint(0, 1)
            )
        return " ".join(words)


def documents(spark, texts, n_partitions=3):
    """Build a documents DataFrame, numbering rows from 0 unless `texts` supplies IDs in tuples."""
    records = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return make_df(spark, records, DOCUMENT_SCHEMA).repartition(n_partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def in_fold(doc_id, fold, of):
    return zlib.crc32(str(doc_id).encode()) % of == fold


def assert_columns_match_sql(df, tables_dir, sql):
    """Assert that the leading columns of `df` match the result of `sql`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(tables_dir, name)).create_view(name)
        expected = connection.sql(f"FROM ({sql}) ORDER BY 1").to_arrow_table()
    actual = df.select(df.columns[: expected.num_columns]).toArrow()
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    for name, values in actual.sort_by(actual.column_names[0]).to_pydict().items():
        expected_values = expected[name].to_pylist()
        is_double = expected[name].type == "double"
        assert values == (
            pytest.approx(expected_values, rel=1e-10) if is_double else expected_values
        ), name
