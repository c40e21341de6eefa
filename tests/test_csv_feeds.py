"""Feeds delivered as CSV export files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from retailstar.sources.csv_feeds import numbered_lines, read_csv_feed
from retailstar.sources.masters import accepted_products, customer_master


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_products_with_quoted_commas_and_short_rows(spark, scratch):
    # Made-up export: CRLF endings, a quoted comma, a short row, an extra field, a blank line.
    write(scratch, "products.csv",
          "productID,productName,productPrice,supplierID,supplierName,storeID,storeName\r\n"
          "1,Kettle,10.00$,1,Alder,1,Harbour\r\n"
          "3,Rug,5.50$,2,\"Loom, Ltd.\",2,Uptown\r\n"
          "\r\n"
          "5,Stool,7.00$\r\n"
          "6,Clock,9.00$,3,Tick,3,Depot,extra\r\n"
          "x7,Lamp,1.00$,3,Tick,3,Depot\r\n")
    feed = read_csv_feed(spark, scratch, "product_feed")
    rows = sorted((tuple(r) for r in feed.collect()), key=lambda r: (r[0] is None, r[0] or 0))
    assert rows[0] == (1, "Kettle", "10.00$", 1, "Alder", 1, "Harbour")
    assert rows[1] == (3, "Rug", "5.50$", 2, "Loom, Ltd.", 2, "Uptown")
    assert rows[2] == (5, "Stool", "7.00$", None, None, None, None)
    assert rows[3] == (6, "Clock", "9.00$", 3, "Tick", 3, "Depot")
    assert rows[4][0] is None
    assert sorted(r.product_id for r in accepted_products(feed).collect()) == [1, 3, 6]
    unquoted = read_csv_feed(spark, scratch, "product_feed", quoted=False)
    assert sorted(r.product_id for r in accepted_products(unquoted).collect()) == [1, 6]


def test_customer_positions_and_first_row_wins(spark, scratch):
    # Made-up customers in two files; the header is line 1 of each file.
    write(scratch, "a.csv", "customer_id,customer_name,gender\n1,Ada,female\n2,Bo,m\n1,Later,Male\n3,Di,\n")
    write(scratch, "b.csv", "customer_id,customer_name,gender\n4,,F\n")
    feed = read_csv_feed(spark, scratch, "customer_feed")
    got = sorted((os.path.basename(r.file_name), r.line_no, r.customer_id, r.customer_name, r.gender)
                 for r in feed.collect())
    assert got == [
        ("a.csv", 2, 1, "Ada", "female"),
        ("a.csv", 3, 2, "Bo", "m"),
        ("a.csv", 4, 1, "Later", "Male"),
        ("a.csv", 5, 3, "Di", ""),
        ("b.csv", 2, 4, "", "F"),
    ]
    master = sorted(tuple(r) for r in customer_master(feed).collect())
    assert master == [(1, "Ada", "F"), (2, "Bo", "m"), (4, "", "F")]


def test_line_numbers_across_blocks(spark, scratch):
    # A made-up file large enough to be split into several blocks.
    body = "".join(f"{i},x{i}\n" for i in range(2, 200001))
    write(scratch, "big.csv", "h1,h2\n" + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "262144")
    try:
        lines = numbered_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() > 1
        bad = lines.filter(lines.line_no > 1).filter(
            F.split(lines.line, ",")[0] != lines.line_no.cast("string")
        )
        assert lines.count() == 200000 and bad.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
