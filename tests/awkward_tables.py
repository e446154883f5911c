"""Copies of the sample tables with the edge cases their schemas allow. All added values are synthetic test data."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.plans.schema import APPLICATION_TABLES, LOAN_TABLES

MODEL_TABLES = ("model_inputs", "model_nodes")
ALL_TABLES = (*LOAN_TABLES, "application_csv_lines", "scoring_requests", *MODEL_TABLES)
UNIQUE_KEYS = dict.fromkeys(APPLICATION_TABLES, "sk_id_curr") | {
    "previous_application": "sk_id_prev"
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "nan",
    "NaN",
    "XDA",
    "xda",
    "a.b",
    "`",
    "it's",
    'say "hi", ok',
    "back\\slash",
    "two\nlines",
    "%s {x}",
]
EDGE_CASE_STRINGS += [
    "${env:HOME}",
    "Active",
    "ACTIVE",
    "𝒳",
    "ｚ",
    "x y",
    "x-y",
    "x y 2",
]
EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    365243.0,
    0.5,
    0.29,
    1e15,
]
EDGE_CASE_INTEGERS = [None, 0, 1, -90, 365243]

CSV_FILES = {
    "z_header_only.csv": ["SK_ID_CURR,AMT_CREDIT"],
    "z_empty_header.csv": ["", "1", "", "2,3"],
    "z_no_key.csv": ["AMT_CREDIT", "5", "x"],
    "É_last.csv": [
        '"sk_id_curr",Amt_Credit,AMT_CREDIT,TARGET,"OCCUPATION_TYPE","A ""B"", C"',
        '1,1e3,ignored,0,"a,b",x',
        '1,.5,,1,"say ""hi"""',
        '2,5.,,"NA",""',
        '3,"7",,+1, padded ',
        "4, 7",
        "5,1d",
        "6,Infinity",
        "7.0,1",
        "8,1,,2147483648",
        "9223372036854775808,1",
        '9,1,,0,"never closed, really',
        '10,1,,0,"ends in doubled""',
        '11,1,,0,5" pipe',
        '12,1,,0,"closed"early',
        "13,1,,0,x,y,",
        ",,,,,",
        " ",
        '14,1,,0,"' + 'long "" text, ' * 2000 + '"',
    ],
}


def make_edge_case_bodies(features):
    def make_body(*values, keys=features):
        padded_values = [*values, *["0.25"] * (len(keys) - len(values))]
        return (
            "{"
            + ", ".join(
                f"{json.dumps(key)}: {value}" for key, value in zip(keys, padded_values)
            )
            + "}"
        )

    valid_body = make_body()
    return [
        *(
            make_body(value)
            for value in [
                "true",
                '"true"',
                "NaN",
                '"NaN"',
                "null",
                '"null"',
                '"1e3"',
                '" 1"',
                '"1d"',
                "-0",
            ]
        ),
        *(
            make_body(value)
            for value in [
                "[]",
                "{}",
                '{"x": 1, "x": 2}',
                '"}"',
                "1E+2",
                "01",
                "123456789012345678901234",
            ]
        ),
        *(
            make_body(value)
            for value in [
                "Infinity",
                "-Infinity",
                "+INF",
                "-NaN",
                r'"\"NaN\""',
                r'"\u0074rue"',
                '"a: NaN"',
            ]
        ),
        valid_body + ',{"end":"0"}] junk',
        make_body('"text"', keys=[features[0], *features]),
        make_body("1", '"text"', keys=[features[0], *features]),
        make_body(keys=features[::-1]),
        make_body('"text"', keys=["extra", *features]),
        make_body(keys=[name.upper() for name in features]),
        f" \n{valid_body}\n ",
        f"{valid_body} trailing",
        f"{valid_body}{valid_body}",
        f"{valid_body},{valid_body}",
        f"{valid_body}]",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        valid_body[:-1],
        *["", " ", "{}", "null", "7", '"text"', None],
    ]


def _inject_edge_cases(name, table, rng):
    key_columns = {
        "sk_id_prev",
        UNIQUE_KEYS.get(name),
        "sk_id_bureau" if name == "bureau" else None,
    }
    values_by_type = {
        pa.string(): [None, *EDGE_CASE_STRINGS],
        pa.float64(): EDGE_CASE_DOUBLES,
        pa.int64(): EDGE_CASE_INTEGERS,
        pa.int32(): [None, 2],
    }
    rows = table.to_pylist()
    for field in table.schema:
        if field.name not in key_columns:
            candidates = rng.sample(
                values_by_type[field.type], k=min(9, len(values_by_type[field.type]))
            )
            for row in rng.sample(rows, k=max(3, len(rows) // 15)):
                row[field.name] = rng.choice(candidates)
    if name in UNIQUE_KEYS:
        # Use the same negative key in each table, so one applicant has both a decided and an open application.
        rows[1][UNIQUE_KEYS[name]] = -7
    else:
        rows += rng.choices(rows, k=20) + [rows[0]] * (len(rows) // 2)
    return rows


def _write_parquet_parts(rows, schema, table_dir):
    table_dir.mkdir()
    for part in range(3):
        pq.write_table(
            pa.Table.from_pylist(rows[part::3], schema),
            table_dir / f"part-{part}.parquet",
        )


def write_edge_case_tables(source_dir, target_dir):
    rng = random.Random(5)
    tables = {
        name: pq.read_table(Path(source_dir) / f"{name}.parquet") for name in ALL_TABLES
    }
    rows_by_table = {name: table.to_pylist() for name, table in tables.items()}
    rows_by_table |= {
        name: _inject_edge_cases(name, tables[name], rng) for name in LOAN_TABLES
    }
    rows_by_table["application_csv_lines"] += [
        {"file_name": name, "line_no": 3 * i, "line_text": line}
        for name, lines in CSV_FILES.items()
        for i, line in enumerate(lines, start=1)
    ]
    features = [
        row["feature"]
        for row in sorted(
            rows_by_table["model_inputs"], key=lambda row: row["input_no"]
        )
    ]
    rows_by_table["scoring_requests"] += 2 * [
        {
            "request_id": -i,
            "received_at": datetime(2021, 3, 14, 2, 30)
            + timedelta(minutes=20 * (i // 4)),
            "sk_id_curr": [None, -7, 100001][i % 3],
            "caller": [None, "", " web"][i % 3],
            "body": body,
        }
        for i, body in enumerate(make_edge_case_bodies(features), start=1)
    ]
    for name, table in tables.items():
        rng.shuffle(rows_by_table[name])
        _write_parquet_parts(
            rows_by_table[name], table.schema, target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_tables(source_dir, target_dir):
    for name in ALL_TABLES:
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        pq.write_table(
            table if name in MODEL_TABLES else table.slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
