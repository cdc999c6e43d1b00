import datetime as dt
import os

import pytest
from parcelyard.session import strip_scheme
from parcelyard.sources.files import audit_files, read_csv, write_csv

T = dt.datetime


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up customer rows with commas, quotes, accents, line breaks, NULLs and empty strings.
    rows = [("c1", "u1", "01001", 'são "paulo", centro', "SP"), ("c2", "u2", None, "line\nbreak", "RJ"),
            ("c3", "u3", "00007", "", "MG")]
    schema = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "customers_csv")
    write_csv(df, path)
    back = read_csv(spark, path, schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_bom_is_not_part_of_the_first_column(spark, scratch):
    folder = os.path.join(scratch, "bom")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "wb") as fh:
        fh.write("﻿customer_id,customer_city\nc1,rio\n".encode("utf-8"))
    back = read_csv(spark, folder, "customer_id string, customer_city string")
    assert back.columns == ["customer_id", "customer_city"] and back.collect()[0].customer_id == "c1"


def test_file_audit_verdicts(spark, scratch):
    # Made-up landed files, deliberately broken in different ways.
    files = {"good.csv": b"a,b\n1,2\n", "empty.csv": b"", "bad.csv": b"a\n\xff\xfe\n",
             "blank.csv": b"  \n1\n", "notes.txt": b"a\n"}
    for name, data in files.items():
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(data)
    manifest = spark.createDataFrame([("file:" + os.path.join(scratch, n),) for n in files], "path string")
    got = {os.path.basename(strip_scheme(r.path)): r.verdict for r in audit_files(spark, scratch, ".csv", manifest).collect()}
    assert got == {"good.csv": "ok", "empty.csv": "zero_bytes", "bad.csv": "bad_utf8",
                   "blank.csv": "blank_header", "notes.txt": "wrong_extension"}
