"""CSV export parsing against Python's csv module, on real and invented lines."""

import csv
import datetime as dt
import os
import re

from epiframe.operators import exports

HEADER = ",".join(exports.EXPORT_HEADER)


def _lines_df(spark, lines):
    data = [(i + 1, "f.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "line_id long, file_name string, line_no int, line string")


def _fields(line):
    return next(csv.reader([line[:-1] if line.endswith("\r") else line]))


def _date(v):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def _expected(lines):
    valid, reasons = {}, {}
    for i, line in enumerate(lines):
        if i == 0:
            continue
        f = _fields(line)
        if len(f) != 10:
            reasons[i + 1] = "field_count"
        elif _date(f[4]) is None:
            reasons[i + 1] = "bad_date"
        elif any(v and (not re.fullmatch(r"[+-]?\d+", v) or abs(int(v)) >= 2 ** 63)
                 for v in f[5:9]):
            reasons[i + 1] = "bad_count"
        elif any(v and not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v) for v in f[2:4]):
            reasons[i + 1] = "bad_coordinate"
        else:
            def nz(v):
                return v if v != "" else None
            valid[i + 1] = (nz(f[0]), nz(f[1]), float(f[2]) if f[2] else None,
                            float(f[3]) if f[3] else None, _date(f[4]),
                            *[int(v) if v else None for v in f[5:9]], nz(f[9]))
    return valid, reasons


# Invented export lines exercising quoting, carriage returns and bad values.
INVENTED = [
    "﻿" + HEADER + "\r",
    'North,"Land, Republic of",1.5,-2.25,2020-03-01,10,1,2,7,Europe\r',
    '"Say ""Hi""",Land,1,2,2020-03-02,11,1,,,Europe',
    ' Spaced ,Land ,,,2020-03-03,12,1,2,9, Europe ',
    "A,B,1,2,2020-02-30,1,1,1,1,R",
    "A,B,1,2,3/1/2020,1,1,1,1,R",
    "A,B,1,2,2020-03-01,x,1,1,1,R",
    "A,B,1,2,2020-03-01,3.7,1,1,1,R",
    "A,B,1,2,2020-03-01,30000000000,1,1,1,R",
    "A,B,1,2,2020-03-01,99999999999999999999,1,1,1,R",
    "A,B,north,2,2020-03-01,1,1,1,1,R",
    "A,B,1,2,2020-03-01,1,1,1",
    "A,B,1,2,2020-03-01,1,1,1,1,R,extra",
    "Ünïcode,Côte,1,2,2020/3/1,1,1,1,1,R",
]


def test_strict_parse_matches_csv_module_on_invented_lines(spark):
    rows, quarantine = exports.parse_export_lines(_lines_df(spark, INVENTED))
    valid, reasons = _expected(INVENTED)
    assert {r[0]: tuple(r[1:]) for r in rows.collect()} == valid
    assert {r["line_id"]: r["reason"] for r in quarantine.collect()} == reasons


def test_strict_parse_matches_csv_module_on_exports(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines_df = spark.read.parquet(f"{data_dir}/report_lines.parquet")
    got_rows, got_q = exports.parse_export_lines(lines_df)
    by_file = {}
    for r in lines_df.collect():
        by_file.setdefault(r.file_name, []).append(r)
    exp_valid, exp_q = {}, {}
    for file_rows in by_file.values():
        file_rows.sort(key=lambda r: r.line_no)
        valid, reasons = _expected([r.line for r in file_rows])
        ids = {r.line_no: r.line_id for r in file_rows}
        exp_valid.update({ids[k]: v for k, v in valid.items()})
        exp_q.update({ids[k]: v for k, v in reasons.items()})
    assert {r[0]: tuple(r[1:]) for r in got_rows.collect()} == exp_valid
    assert {r["line_id"]: r["reason"] for r in got_q.collect()} == exp_q


def test_lenient_parse(spark):
    out = exports.parse_export_lines_lenient(_lines_df(spark, INVENTED))
    got = {r["line_id"]: r for r in out.collect()}
    assert got[8]["confirmed"] == 3            # 3.7 keeps its integer part
    assert got[7]["confirmed"] is None         # x
    assert got[9]["confirmed"] == 30000000000
    assert got[10]["confirmed"] is None        # beyond 64 bits
    assert got[5]["obs_date"] is None          # impossible day
    assert got[14]["obs_date"] == dt.date(2020, 3, 1)
    assert got[12]["who_region"] is None       # absent trailing field
    assert got[11]["lat"] is None


def test_preview_and_header_names(spark):
    lines = _lines_df(spark, INVENTED)
    prev = {r["line_no"]: list(r["fields"]) for r in exports.preview_lines(lines).collect()}
    assert prev == {n: _fields(INVENTED[n - 1]) for n in (2, 3, 4)}
    names = {(r[0], r[1]): r[2] for r in exports.clean_header_names(lines).collect()}
    assert names[(1, "Province/State")] == "province_state"
    assert names[(10, "WHO Region")] == "who_region"
    assert len(names) == 10
