"""Compare CSV field and number parsing with Python's `csv` and `decimal` modules on random input."""

import csv
import math
import random
import re
from decimal import Decimal

from pyspark.sql.functions import array, col

from stayscope.functions.csv_text import (
    parse_decimal,
    parse_header,
    parse_whole_numbers,
)
from stayscope.sources.storage import create_local_df
from tests.helpers import collect_rows


def random_field(rng: random.Random) -> str:
    if rng.random() < 0.5:
        return "".join(rng.choices("a1 é;\\'", k=rng.randrange(4)))
    return (
        '"'
        + "".join(rng.choices(["a", ",", " ", '""', "\\", "📱"], k=rng.randrange(5)))
        + '"'
    )


def test_field_parsing_matches_csv_module(spark):
    rng = random.Random(9)
    lines = [
        ",".join(random_field(rng) for _ in range(rng.randint(1, 6)))
        for _ in range(5000)
    ]
    df = create_local_df(spark, [(line,) for line in lines], "line string")
    for row in collect_rows(df.withColumn("fields", parse_header(col("line")))):
        assert row["fields"] == next(csv.reader([row["line"]])), row["line"]


def exact_value(cell: str) -> Decimal | None:
    return (
        Decimal(cell)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell)
        else None
    )


def test_number_parsing_matches_decimal_module(spark):
    rng = random.Random(10)
    tokens = [
        "0",
        "0",
        "1",
        "25",
        "9223372036854775807",
        ".",
        ".",
        "e",
        "e1",
        "E-2",
        "-",
        "+",
        "d",
        "_",
    ]
    cells = {"".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(20_000)}
    # Exclude very long exponents, which can exceed the decimal module's limits.
    df = create_local_df(
        spark,
        [(cell,) for cell in cells if not re.search("[eE][+-]?[0-9]{9}", cell)],
        "cell string",
    )
    parsed_df = df.select(
        "cell", parse_whole_numbers(array("cell"))[0], parse_decimal(col("cell"))
    )
    for cell, long_value, double_value in parsed_df.collect():
        expected = exact_value(cell)
        is_finite = expected is not None and math.isfinite(float(expected))
        assert double_value == (float(expected) if is_finite else None), cell
        assert long_value == (
            int(expected)
            if is_finite and expected == int(expected) and -(2**63) <= expected < 2**63
            else None
        ), cell
