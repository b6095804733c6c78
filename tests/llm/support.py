"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larder.sources.tables import table_path

_LONG, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
    "conversations": {"conv_id": _LONG, "turn": _LONG, "role": _TEXT, "text": _TEXT},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "12 345",
    "\0 \x1c \x85\xa0\u2028 a",
    "\u212a \u0130 \xc9 \xdf \U0001f600 \u98df\u54c1",
    "a" * 30_000,
]

# Column names that the operators use internally, plus some that require quoting.
CLASHING_NAMES = (
    """size score kept words lines matches labels fingerprint host verdict rule best
    rank draw copy n_words n_tokens component_id contaminated lang_pred input:0:doc_id fields part
    _salt _place _slice TARGET a.b a`b""".split()
)


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples. Omitted trailing columns are null."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    """Build a DataFrame with extra columns that collide with the operators' internal names."""
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
    return (
        spark.createDataFrame(make_arrow_table(name, rows))
        .coalesce(3)
        .select("*", *extra_columns)
    )


def data_dir(folder, **tables):
    """Write each list of tuples as a Parquet table in ``folder`` and return the folder path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), table_path(str(folder), name))
    return str(folder)


def read_stored_rows(folder, name):
    """Read a Parquet table as a list of tuples."""
    return list(zip(*pq.read_table(table_path(folder, name)).to_pydict().values()))


def with_edge_case_rows(texts):
    """Enumerate ``texts`` and ``EDGE_CASE_TEXTS``, then add a duplicate row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, texts[-1])]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def random_words(rng, n, letters="abcdefghijklmnopqrstuvwxyz"):
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(n)]


def random_prose(seed, n_words, letters="abcdefghijklmnopqrstuvwxyz"):
    """Generate sentences of up to ten random words each."""
    words = random_words(random.Random(seed), n_words, letters)
    return " ".join(
        " ".join(words[n : n + 10]).capitalize() + "." for n in range(0, n_words, 10)
    )


def assert_no_python_udfs(df):
    """Assert that the physical plan of ``df`` runs no Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
