"""Small synthetic versions of all tables, covering edge cases and real-world data quality issues.

The malformed CSV lines and JSON bodies below are intentional.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from stayscope import CHURN
from stayscope.sources import tables
from tests.helpers import march_timestamp, write_rows

HEADER = ",".join(CHURN.headers)
WEIGHTS = (
    0.09,
    3.5,
    -0.015,
    -0.13,
    0.0001,
    -0.03,
    -0.008,
    -0.01,
    0.1,
    -0.65,
    1.4,
    -0.015,
    -0.001,
)
DEFAULT_FEATURES = dict(
    zip(CHURN.names, (3, 0, 30, 1, 900, 20, 10, 8, 2, 1, 1, 30, 120.5))
)


def generate_customer(rng: random.Random) -> dict:
    values = (
        rng.randrange(20),
        int(rng.random() < 0.2),
        rng.randrange(1, 48),
        rng.randrange(11),
        rng.randrange(9000),
        rng.randrange(100),
        rng.randrange(80),
        rng.randrange(40),
        rng.randrange(1, 4),
        rng.randrange(1, 3),
        rng.randrange(1, 3),
        rng.randrange(18, 70),
        rng.randrange(50_000) / 100,
    )
    logit = sum(weight * value for weight, value in zip(WEIGHTS, values))
    return {
        **dict(zip(CHURN.names, values)),
        "churn": int(rng.random() < 1 / (1 + math.exp(-logit))),
    }


def generate_customers(count: int, seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    return [
        {"customer_id": customer_id, **generate_customer(rng)}
        for customer_id in range(count)
    ]


INVALID_OVERRIDES = (
    {"age": None},
    {"tariff_plan": None},
    {"customer_value": math.nan},
    {"customer_value": math.inf},
    {"customer_value": -math.inf},
    {"customer_value": -3.5},
    {"customer_value": -0.0},
    {"customer_value": 0.0},
    {"age_group": 0, "churn": 0},
    {"age": -1},
    dict.fromkeys(CHURN.names),
)


def _make_customer_features() -> list[dict]:
    rows = generate_customers(300)
    for row, overrides in zip(
        rows, (*INVALID_OVERRIDES, {"churn": None}, {"churn": 2}, {"churn": -1})
    ):
        row.update(overrides)
    # A third of the rows have identical features and negative IDs, some with conflicting labels.
    return rows + [
        {"customer_id": -i, **DEFAULT_FEATURES, "churn": int(i % 7 == 0)}
        for i in range(1, 151)
    ]


def csv_line(row: dict, **cells: str) -> str:
    return ",".join(cells.get(name, str(row[name])) for name in CHURN.columns)


def _make_exports() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(2)
    base_row = {**DEFAULT_FEATURES, "churn": 0}
    edge_case_cells = (
        "12.0",
        "1.2e1",
        "+7",
        " 4 ",
        '"5"',
        '" 6 "',
        "",
        '""',
        "NA",
        "12.5",
        "2147483647",
        "2147483648",
    )
    edge_case_cells += (
        "-2147483648",
        "1e400",
        "NaN",
        "Infinity",
        "7d",
        "0x1F",
        "1_000",
        "٣",
        '"1,5"',
        ".5",
        "5.",
        "-0",
    )
    edge_case_cells += ("\t3", '"3"""', '"3"4', '3"')
    lines_by_file = {
        1: [
            f"{customer_id},{csv_line(generate_customer(rng))}"
            for customer_id in range(280, 420)
        ]
        + [f"7,{csv_line(base_row, age=cell)}" for cell in edge_case_cells]
        + [f"8,{csv_line(base_row, customer_value=cell)}" for cell in edge_case_cells]
        + [
            f"{key},{csv_line(base_row)}"
            for key in (
                "",
                "x",
                "9007199254740993",
                "9223372036854775808",
                "-3",
                "12.0",
            )
        ]
        + [
            "",
            "   ",
            "5,1",
            f"6,{csv_line(base_row)},extra",
            ",,,,,,,,,,,,,,",
            f"Customer ID,{HEADER}",
        ],
        2: [
            ",".join(reversed(csv_line(generate_customer(rng)).split(",")))
            for _ in range(30)
        ],
        3: [f'"note, with ""quotes"" and ü",{csv_line(base_row)},7'] * 40
        + [f'"{"long, " * 3000}",{csv_line(base_row)},900'],
        4: [f"1,{csv_line(base_row)}"],
        7: [f"1,{csv_line(base_row)},2"],
        8: [
            f"7,{csv_line(base_row, age='50')}",
            f"2,{csv_line(base_row, seconds_of_use='4000000000')}",
        ],
        99: [f"1,{csv_line(base_row)}"],
    }
    files = [
        (1, "plain.csv", march_timestamp(3, 23, 59), f"Customer ID,{HEADER}"),
        (
            2,
            "reversed.csv",
            march_timestamp(4),
            ",".join(f'"{name}"' for name in reversed(CHURN.headers)),
        ),
        (
            3,
            "notes.csv",
            march_timestamp(3, 23, 59),
            f'"Notes, ""free""",{HEADER},Customer ID',
        ),
        (
            4,
            "misspelt.csv",
            march_timestamp(5),
            f"Customer ID,{HEADER.replace('  ', ' ').replace('Churn', 'churn')},Age,,",
        ),
        (5, "empty.csv", march_timestamp(5), None),
        (6, "header only.csv", march_timestamp(5), HEADER),
        (7, "two ids.csv", march_timestamp(6), f"Customer ID,{HEADER},Customer ID"),
        (8, "older.csv", march_timestamp(2), f"Customer ID,{HEADER}"),
        (9, "blank header.csv", march_timestamp(2), ""),
    ]
    return files, [
        (file_id, line_no, line)
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 2)
    ]


def _make_models() -> list[dict]:
    return [
        {
            "model_id": model_id,
            "created_at": march_timestamp(9 - model_id),
            "intercept": intercept,
            **{
                f"w_{name}": weight * factor
                for name, weight in zip(CHURN.names, WEIGHTS)
            },
        }
        for model_id, intercept, factor in (
            (3, 0.1, 1.0),
            (1, 0.0, 0.0),
            (2, -0.4, 40.0),
        )
    ]


DEPLOYMENTS = (
    (1, "north", 1, march_timestamp(1)),
    (3, "north", 3, march_timestamp(4, 12)),
    (2, "north", 2, march_timestamp(4, 12)),
    (4, "north", 1, march_timestamp(7)),
    (5, "south", 77, march_timestamp(4)),
    (6, "south", 2, march_timestamp(6)),
    (7, "unused", 3, march_timestamp(1)),
)


def make_instance_json(**overrides: str | None) -> str:
    """Build a JSON instance from default features. Keywords override raw JSON values; None omits the key."""
    fields = {
        **{
            name: str(value)
            for name, value in zip(CHURN.json_names, DEFAULT_FEATURES.values())
        },
        **overrides,
    }
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}' for name, text in fields.items() if text is not None
        )
        + "}"
    )


def request(*instances: str) -> str:
    return f'{{"instances": [{", ".join(instances)}]}}'


_VALID_REQUEST = request(make_instance_json())
_EDGE_CASE_VALUES = (
    '"30"',
    '"-1.5e2"',
    "true",
    "false",
    "1E2",
    "-0.0",
    "3000000000",
    "1e300",
    "1e-400",
)
_EDGE_CASE_VALUES += ("0.1234567890123456789", "-1e999", '"-1e999"', '"-"')
_EDGE_CASE_VALUES += (
    "null",
    '"true"',
    '" 30"',
    '"+1"',
    '"01"',
    '"1."',
    '"7d"',
    '""',
    '"NaN"',
    '"1e999"',
    "1e999",
    "9" * 400,
)
_EDGE_CASE_VALUES += (
    "[30]",
    '{"a": 1}',
    "NaN",
    "-Infinity",
    "01",
    "1.",
    r'"30\n"',
    r'"\u0033"',
)
EDGE_CASE_BODIES = (
    *(
        None,
        "",
        " ",
        "null",
        "1",
        "true",
        '"instances"',
        "[]",
        "{}",
        '["instances"]',
        "<html></html>",
    ),
    *(
        _VALID_REQUEST[:-1],
        _VALID_REQUEST + " x",
        _VALID_REQUEST + "]",
        _VALID_REQUEST + _VALID_REQUEST,
        f"{_VALID_REQUEST},{_VALID_REQUEST}",
        f"{_VALID_REQUEST},1]",
        f"\n\t {_VALID_REQUEST} \r\n",
    ),
    *(
        _VALID_REQUEST.replace('"', "'"),
        _VALID_REQUEST.replace("}]", ",}]"),
        _VALID_REQUEST.replace("}]", "},]"),
        _VALID_REQUEST.replace("inst", "Inst"),
    ),
    *(
        f'{{"instances": {value}}}'
        for value in (
            "null",
            "1",
            '"[]"',
            json.dumps(f"[{make_instance_json()}]"),
            make_instance_json(),
            "[]",
        )
    ),
    *(
        request(item)
        for item in ("{}", "null", "1", "[1, 2]", json.dumps(make_instance_json()))
    ),
    *(request(make_instance_json(Age=text)) for text in _EDGE_CASE_VALUES),
    request(make_instance_json(), "null"),
    request(make_instance_json(), make_instance_json(Age=None)),
    request(make_instance_json(Age=None, Status="null"), make_instance_json(Age=None)),
    request(make_instance_json(Age=None, age="30")),
    request(
        make_instance_json(
            age='"x"', remark=r'"a \"}], NaN,]"', nested='{"Age": null, "a": 1, "a": 2}'
        ),
        make_instance_json(age="1"),
    ),
    request(make_instance_json().replace('"Age"', r'"\u0041ge"')),
    request(make_instance_json()[:-1] + ', "Age": "x"}'),
    request(
        make_instance_json(Age='"x"')[:-1]
        + ', "Age": 70, "Call Failure ": 1, "Call Failure ": 2, "": 0}'
    ),
    f'{{"instances": 1, "instances": [{make_instance_json()}]}}',
    f'{{"instances": [{make_instance_json()}], "instances": "[]"}}',
    f'{{"payload": {_VALID_REQUEST}}}',
    request(
        *(make_instance_json(Complains=str(i % 2), Age=str(i)) for i in range(120))
    ),
)


def _make_requests() -> list[tuple]:
    bodies = [
        *EDGE_CASE_BODIES,
        *(
            request(make_instance_json(Age=str(age)), make_instance_json(Complains="1"))
            for age in range(60)
        ),
    ]
    callers = ("app", "App", "app ", None)
    endpoints = ("north", "south", "North")
    rows = [
        (
            i,
            march_timestamp(3, 12) + timedelta(hours=i % 96),
            endpoints[i % 3],
            callers[i % 4],
            body,
        )
        for i, body in enumerate(bodies)
    ]
    return rows + rows[::3] + [rows[-1]] * 50


def _make_traffic() -> list[dict]:
    rng = random.Random(3)
    rows = []
    for log_id in range(1500):
        # No traffic on March 5. Timestamps fall on the hour, so many tie or coincide with a deployment time.
        ts = march_timestamp(rng.choice((3, 4, 6, 7, 8)), rng.randrange(24))
        delay = rng.choice((0, 5, 5, 5, 5, 5, 3600, 3600.000001, 200_000, -60))
        row = {
            "log_id": log_id,
            "ts": ts,
            "logged_at": ts + timedelta(seconds=delay),
            **generate_customer(rng),
        }
        row |= {
            "endpoint": rng.choice(("north", "north", "south", "North")),
            "customer_id": rng.randrange(-5, 340),
        }
        if log_id % 3 == 0:
            row |= {
                **DEFAULT_FEATURES,
                "customer_id": 20,
                "complains": int(rng.random() < 0.3),
            }
        if log_id % 20 == 1:
            row |= rng.choice(
                (
                    *INVALID_OVERRIDES,
                    {"customer_id": None},
                    {"seconds_of_use": 2**31 - 1},
                    {"age": -(2**31)},
                )
            )
        if ts.day >= 7 and row["endpoint"] == "south":
            row |= {"tariff_plan": 3, "frequency_of_sms": None}
        rows.append(row)
    last_ts = march_timestamp(9, 23, 59, 59, 999_999)
    rows.append(
        {
            "log_id": 1503,
            "ts": last_ts,
            "logged_at": last_ts + timedelta(days=2),
            "endpoint": "alone",
            "age": 40,
        }
    )
    return rows + rows[::10] + [rows[5]] * 100


def make_response_json(prediction: str = "0", probability: str = "0.25") -> str:
    return f'{{"predictions": [{{"prediction": {prediction}, "probability_churn": {probability}}}]}}'


EDGE_CASE_RESPONSES = (
    *(None, "", "<html>502</html>", "[]", "{}"),
    *(
        make_response_json()[:-2],
        make_response_json() + "x",
        make_response_json().replace("pred", "Pred", 1),
    ),
    *(
        f'{{"predictions": {value}}}'
        for value in ("[]", "null", '"[]"', "{}", "[null]", "[1]", "[{}]", "[[0, 0.5]]")
    ),
    *(
        make_response_json(prediction=text)
        for text in ("1", "1.0", "1e0", "-0", "2", "0.5", '"1"', "true", "null")
    ),
    *(
        make_response_json(probability=text)
        for text in (
            "0",
            "1",
            "1e-320",
            "1.0001",
            "-0.1",
            '"0.5"',
            "false",
            "NaN",
            "1e999",
        )
    ),
    make_response_json(prediction='7, "prediction": 1'),
    make_response_json(prediction='1, "prediction": 7'),
    make_response_json()[:-2] + ', {"prediction": 1}]}',
)


def _make_responses() -> list[tuple]:
    rng = random.Random(4)
    statuses = (200, 200, 200, 302, 399, 400, 500, 199, 0, None)
    runs = [
        [
            (statuses[i % 10], float(i), body)
            for i, body in enumerate(EDGE_CASE_RESPONSES * 3)
        ]
    ]
    # One run exactly at each SLO threshold, one just within all of them, one with null durations and one with a single row.
    runs.append([(500, 5.0, None)] + [(200, 5.0, make_response_json())] * 99)
    runs.append(
        [(200, 10.0, make_response_json())] * 57
        + [(200, 2000.0, make_response_json())] * 4
    )
    runs.append([(200, 1.0, make_response_json())] * 10)
    runs.append([(200, 1999.5, make_response_json())] * 11)
    runs.append([(200, None, make_response_json())] * 12)
    runs.append([(200, 0.0, make_response_json())])
    rows = [
        (
            run_id,
            "idle" if run_id == 5 else "north",
            march_timestamp(4, 9 + run_id) + timedelta(seconds=i),
            *response,
        )
        for run_id, responses in enumerate(runs)
        for i, response in enumerate(responses)
    ]
    for _ in range(400):
        sent_at = march_timestamp(3) + timedelta(minutes=15 * rng.randrange(400))
        response = (
            rng.choice((200,) * 6 + (503,)),
            rng.choice((rng.expovariate(0.002), 60_000.0, 12.0)),
            make_response_json(),
        )
        rows.append((50, rng.choice(("north", "south")), sent_at, *response))
    return [(i, *row) for i, row in enumerate(rows)]


THRESHOLDS = (
    ("feature_skew", "complains", 0.02),
    ("feature_skew", "age_group", None),
    ("feature_skew", "Age", 0.0),
    ("feature_drift", "age", 0.5),
    ("attribution_skew", "status", 0.001),
    ("unknown", "age", 0.0),
)


def make_edge_case_tables() -> dict[tables.Table, list]:
    files, lines = _make_exports()
    return {
        tables.EXPORT_FILES: files,
        tables.EXPORT_LINES: lines,
        tables.CUSTOMER_FEATURES: _make_customer_features(),
        tables.CHURN_MODELS: _make_models(),
        tables.MODEL_DEPLOYMENTS: list(DEPLOYMENTS),
        tables.PREDICT_REQUESTS: _make_requests(),
        tables.TRAFFIC_LOG: _make_traffic(),
        tables.LOAD_RESPONSES: _make_responses(),
        tables.ALERT_THRESHOLDS: list(THRESHOLDS),
    }


def write_edge_case_tables(data_dir: Path, **overrides: list) -> str:
    """Write all tables to `data_dir`. Keyword arguments override the rows of the table with the same name."""
    for table, rows in make_edge_case_tables().items():
        write_rows(
            Path(table.path_in(str(data_dir))),
            table.schema,
            overrides.get(table.name, rows),
        )
    return str(data_dir)
