"""Text at the edges of what the parsers accept, and reports with hand-worked results. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from epiframe.functions.arith import per_million
from epiframe.functions.csvline import malformed, parse_fields, split_fields
from epiframe.functions.dates import parse_report_date
from epiframe.operators import audits, exports, trends


def _fields(spark, *lines):
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    return [r[0] for r in rows.orderBy("i").select(parse_fields(F.col("line"))).collect()]


def test_long_quoted_fields_and_many_quotes_parse(spark):
    long, quotes = "x," * 50_000, '""' * 5_000
    assert _fields(spark, f'a,"{long}",b', f'"{quotes}",c') == [["a", long, "b"], ['"' * 5_000, "c"]]


def test_fields_keep_empty_ends_and_one_carriage_return(spark):
    assert _fields(spark, ",a,", "", "a,b\r\r", '"a ""b"", c",d\r') == [["", "a", ""], [""], ["a", "b\r"], ['a "b", c', "d"]]


def test_stray_quote_is_malformed(spark):
    row = spark.createDataFrame([('a,b"c,d',)], "line string").select(F.exists(split_fields(F.col("line")), malformed))
    assert row.first()[0]


def test_values_with_a_final_line_break_are_refused(spark):
    row = spark.createDataFrame([("2020-01-01\n", "2020/1/1\n", "12\n")], "a string, b string, c string").select(
        parse_report_date("a"), parse_report_date("b"), F.col("c").rlike(exports.COUNT_REGEX)).first()
    assert tuple(row) == (None, None, False)


def test_missing_and_empty_provinces_are_places_of_their_own(spark):
    rows = spark.createDataFrame([("A", ""), ("A", "x"), ("A", None), ("A", "n")], "country_region string, province_state string")
    assert audits.approx_places_per_country(rows).first()["places_approx"] == 4


def test_rates_of_one_person_in_a_huge_population(spark):
    rows = spark.createDataFrame([(1, 3_000_000_000_000_000_000)], "n long, p long")
    assert abs(rows.select(per_million("n", "p")).first()[0] - 3e-13) < 1e-20


SERIES = "country_region string, province_state string, confirmed long, deaths long"
POPULATION = "country_region string, total_cases long, total_deaths long, continent string, population long"
CASES = ("country_region string, new_cases long, confirmed long, deaths long, recovered long, who_region string, "
         "deaths_per_100_cases double")


def _sources(spark):
    series = spark.createDataFrame([("A", "p", 10, 1), ("A", "p", 30, 3), ("A", None, 5, None), ("B", None, 0, 0), ("C", None, 7, 1)],
                                   SERIES)
    population = spark.createDataFrame([("A", 50, 5, "X", 1000), ("B", 1, 0, "X", 0), ("D", 9, 9, "Y", 9)], POPULATION)
    cases = spark.createDataFrame([("A", 2, 40, 4, 8, "R", 10.0), ("B", 1, 0, 0, 0, "R", 0.0)], CASES)
    return series, population, cases


def test_trends_per_province(spark):
    day = lambda n: dt.date(2031, 1, n)
    rows = spark.createDataFrame(
        [(day(1), "A", "p", 5, 0), (day(1), "A", None, 100, 1), (day(2), "A", "p", 9, 2), (day(3), "A", "p", 8, None),
         (day(3), "A", None, 130, 4)],
        "obs_date date, country_region string, province_state string, confirmed long, deaths long")
    out = trends.daily_trends(rows, keys=("country_region", "province_state")).collect()
    assert {(r.province_state, r.obs_date.day): (r.new_cases, r.new_cases_7d, r.deaths_7d) for r in out} == {
        ("p", 1): (None, None, None), ("p", 2): (4, 4.0, 2.0), ("p", 3): (-1, 1.5, 2.0),
        (None, 1): (None, None, None), (None, 3): (30, 30.0, 3.0)}
