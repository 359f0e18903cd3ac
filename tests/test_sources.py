"""Bronze CSV and layered Parquet round trips, collection windows and company slugs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pricewake.functions.text import company_slug
from pricewake.sources.sinks import write_csv, write_table
from pricewake.sources.tables import read_bronze_csv, read_first_existing

SCHEMA = "issuer_code string, subject string, quarter string"


def test_bronze_csv_round_trip(spark):
    rows = [("000913", 'Lucro "recorde", trimestral\nsegunda linha', "Q1"), (" 0042", "", "Q2"), ("7", None, "Q1")]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="bronze-"), "filings")
    write_csv(df, path, partition_by=("quarter",))
    back = read_bronze_csv(spark, path, "issuer_code string, subject string", glob="*.csv")
    got = sorted((r["issuer_code"], r["subject"] or "", r["quarter"]) for r in back.collect())
    assert got == sorted((a, b or "", c) for a, b, c in rows)


def test_first_existing_layer(spark):
    root = tempfile.mkdtemp(prefix="layers-")
    gold = os.path.join(root, "gold")
    write_table(spark.createDataFrame([("a", 1)], "k string, v int"), gold)
    got = read_first_existing(spark, [os.path.join(root, "silver"), gold])
    assert [tuple(r) for r in got.collect()] == [("a", 1)]


PAGES = "page_id long, window_start date, window_end date, page_no int, body string"


def test_company_slug(spark):
    # Invented names.
    names = {"Água Azul S.A.": "AGUA_AZUL", "Água Azul SA": "AGUA_AZUL_SA", " água  SA azul LTDA. ": "AGUA_AZUL", "A\u0301gua S/A": "AGUA",
             "Norte S.A. - Em Recuperação": "NORTE", "S.A.": "", "Foo-Bar & Cia. Ltda": "FOOBAR_CIA", "Ofi\ufb01cina\xa0Sul": "OFIFICINA_SUL",
             "X" * 60: "X" * 40, "SA.LTDA": "SALTDA"}
    df = spark.createDataFrame([(n,) for n in [*names, None]], "n string")
    assert [r[0] for r in df.select(company_slug(F.col("n"))).collect()] == [*names.values(), ""]


def test_ratio_pages_give_one_row_per_company_and_day(spark):
    from pricewake.sources.html_ratios import daily_ratios, read_ratio_pages
    columns = {"Price": "price", "Symbol": "symbol", "P/E": "pe", "ROE": "roe"}
    # Made-up pages in the layout of a ratio screen.
    head = "<table><tr><th>P/E</th><th><a href='x'>Symbol</a></th><th>Price</th></tr>"
    one = head + "<tr><td>-3,20<td>AAA&#51;<td>1.234,5&nbsp;</tr><tr><td>1</td><td>OTHER3</td><td>1</td></tr></table><table><tr><td>AAA3</td></table>"
    two = head + "<tr><td>-</td><td>BBB4</td><td><table><tr><td>7</td></tr></table></td></tr><tr><td>9</td><td>BBB4</td></tr></table>"
    day = dt.datetime(2026, 3, 31, 10)
    rows = [(1, day, one), (2, day.replace(hour=18), two), (3, day, "<p>closed</p>"), (4, day, None), (5, day, "<table><tr><td>x</table>")]
    pages = spark.createDataFrame(rows, "page_id long, fetched_at timestamp_ntz, html string")
    read = read_ratio_pages(pages, columns)
    got = {r["symbol"]: r for r in daily_ratios(read, spark.createDataFrame([("AAA3",), ("BBB4",)], "symbol string"), columns).collect()}
    assert {k: (r["price"], r["pe"], r["roe"]) for k, r in got.items()} == {"AAA3": (1234.5, -3.2, None), "BBB4": (None, 9.0, None)}
    assert got["AAA3"]["collected_on"] == dt.date(2026, 3, 31)
    assert sorted(r["page_id"] for r in read.filter("not has_table").collect()) == [3, 4, 5]


def test_a_partition_gets_one_file_however_many_tasks_hold_its_rows(spark):
    df = spark.range(0, 1000, 1, 16).withColumn("month", F.col("id") % 3)
    path = os.path.join(tempfile.mkdtemp(prefix="layer-"), "rows")
    write_table(df, path, partition_by=("month",))
    back = spark.read.parquet(path)
    assert back.count() == 1000 and len(back.inputFiles()) == 3
