"""Delimited-text round trips, set-aside lines, file-named imports and legal column names."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from riskframe.functions.names import legal_names, legalise_columns
from riskframe.sources.text import COMMA, SEMICOLON, import_delimited, import_named_files, write_delimited

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("at", T.TimestampType()),
])

# Odd rows: NULLs everywhere, blanks around text, separators and quotes inside text, an empty string.
ROWS = [
    (1, "plain", 1.5, 3, dt.datetime(2021, 1, 2, 3, 4, 5, 123456)),
    (2, "  padded  ", 202500.5, None, None),
    (3, "with, comma; and \"quotes\"", None, 0, dt.datetime(2020, 12, 31, 23, 59, 59)),
    (4, None, -0.25, -7, dt.datetime(2021, 6, 1)),
    (5, "", 1e-7, 1, None),
    (5, "", 1e-7, 1, None),
]


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="riskframe-text-")


@pytest.mark.parametrize("dialect", [COMMA, SEMICOLON], ids=["comma", "semicolon"])
def test_round_trip_keeps_every_row(spark, dialect):
    df = spark.createDataFrame(ROWS, SCHEMA)
    d = _fresh()
    write_delimited(df, f"{d}/text", dialect)
    res = import_delimited(spark, f"{d}/text", SCHEMA, f"{d}/parsed", dialect)
    assert res.rows.exceptAll(df).count() == 0 and df.exceptAll(res.rows).count() == 0
    assert res.rejected.count() == 0


def test_semicolon_export_uses_decimal_comma(spark):
    df = spark.createDataFrame([(1, "a", 202500.5, 1, None)], SCHEMA)
    d = _fresh()
    write_delimited(df.coalesce(1), f"{d}/text", SEMICOLON)
    text = "".join(open(os.path.join(f"{d}/text", f)).read() for f in os.listdir(f"{d}/text") if f.endswith(".csv"))
    assert "202500,5" in text and ";" in text


def test_bad_lines_are_set_aside(spark):
    d = _fresh()
    os.makedirs(f"{d}/text")
    with open(f"{d}/text/part.csv", "w") as f:
        f.write("id;name;amount;n;at\n1;a;2,5;4;NA\nxx;b;1,0;1;NA\n3;c;not-a-number;1;NA\n")
    res = import_delimited(spark, f"{d}/text", SCHEMA, f"{d}/parsed", SEMICOLON)
    assert [tuple(r) for r in res.rows.collect()] == [(1, "a", 2.5, 4, None)]
    assert res.rejected.count() == 2


def test_header_that_differs_fails(spark):
    d = _fresh()
    os.makedirs(f"{d}/text")
    with open(f"{d}/text/part.csv", "w") as f:
        f.write("id,label,amount,n,at\n1,a,2.5,4,NA\n")
    with pytest.raises(Exception):
        import_delimited(spark, f"{d}/text", SCHEMA, f"{d}/parsed", COMMA).rows.collect()


def test_named_files_take_their_name_and_skip_other_files(spark):
    d = _fresh()
    os.makedirs(f"{d}/files")
    for name, rows in {"team_a.csv": ["1,x,1.0,1,NA", "2,y,2.0,2,NA"], "TEAM_b.v2.csv": ["3,z,3.0,3,NA"]}.items():
        with open(f"{d}/files/{name}", "w") as f:
            f.write("id,name,amount,n,at\n" + "\n".join(rows) + "\n")
    with open(f"{d}/files/notes.txt", "w") as f:
        f.write("id,name,amount,n,at\n9,q,9.0,9,NA\n")
    res = import_named_files(spark, f"{d}/files", SCHEMA, "team", f"{d}/parsed")
    got = sorted((r["team"], r["id"]) for r in res.rows.collect())
    assert got == [("TEAM_b.v2", 3), ("team_a", 1), ("team_a", 2)]


def test_legal_names():
    assert legal_names(["V1", "V 1", "v.2", "V1", "1x", "a-b", "A_B", "v1"]) == [
        "V1", "V_1", "v_2", "V1_1", "X1x", "a_b", "A_B_1", "v1_2",
    ]


def test_legalise_columns_keeps_rows(spark):
    df = spark.createDataFrame([(1, 2.0, "a"), (None, None, None)], "`row id` int, `v.2` double, `V 1` string")
    renamed, mapping = legalise_columns(df)
    assert renamed.columns == ["row_id", "v_2", "V_1"]
    assert [tuple(r) for r in renamed.collect()] == [tuple(r) for r in df.collect()]
    assert [tuple(r) for r in mapping.orderBy("position").collect()] == [
        (1, "row id", "row_id"), (2, "v.2", "v_2"), (3, "V 1", "V_1"),
    ]
