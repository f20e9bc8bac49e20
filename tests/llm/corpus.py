"""Small test corpora. All texts in these tests are synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayscope.llm.tables import DOCUMENTS
from stayscope.sources.storage import create_local_df

# Names that collide with the operators' output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "rank",
    "_key",
    "_rank",
    "_result",
    "_digest",
    "_words",
    "_slot",
    "length",
    "a.b",
)


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


# Covers nulls in every column, empty and very long texts, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (901, None, None, None),
    (902, "", "en", "host"),
    (903, " \n\t ", None, "host"),
    (None, generate_text(1, 60), "en", None),
    (904, generate_text(2, 60), "en", "host"),
    (904, generate_text(2, 60), "en", "host"),
    (905, generate_text(3, 60), "en", "host"),
    (905, generate_text(4, 60), "en", "host"),
    (906, generate_text(5, 250_000), "en", "host"),
]


def create_documents_df(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` rows, adding `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    df = create_local_df(spark, padded_rows, DOCUMENTS.schema).repartition(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_stored_documents(data_dir: str) -> list[dict]:
    return pq.read_table(DOCUMENTS.path_in(data_dir)).to_pylist()


def assert_extra_columns_preserved(rows: Sequence[dict]) -> None:
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
