"""A small hand-made feed set with known answers.

All names, prices, ids and dates here are made up for the tests.  The rows
cover the awkward cases of each rule: padded and malformed prices, blank and
one-letter genders, repeated and superseded customers, short order times,
quantities with signs and padding, unknown products and customers, an order
whose first line is later ignored, a supplier with two names and a store name
with a trailing space.
"""

from __future__ import annotations

import os

from retailstar import schemas

PRODUCTS = [
    (1, "Kettle", "10.00$", 1, "Alder", 1, "Harbour"),
    (2, "Lamp", "20.00$", 1, "Birch", 1, "Harbour"),
    (3, "Rug", " 5.50 $", 2, "Loom, Ltd.", 2, "Uptown"),
    (4, "Vase", "free", 2, "Loom", 2, "Uptown"),
    (5, "Stool", "7.00$", None, None, None, None),
    (6, "Clock", "9.00$", 3, "Tick", 3, "Depot"),
    (7, "Chair", "1,069.99$", 3, "Tick", 3, "Depot"),
    (8, "Desk", "99999999.995$", 3, "Tick", 3, "Depot"),
    (9, "Mug", "\t2.675", 3, "Tick", 3, "Depot "),
]

CUSTOMERS = [
    (1, "Ada", "female", "crm/a.csv", 2),
    (2, "Bo", "m", "crm/a.csv", 3),
    (1, "Duplicate", "Male", "crm/a.csv", 4),
    (3, "Di", "", "crm/a.csv", 5),
    (4, None, "F", "crm/a.csv", 6),
    (5, "", " F", "crm/a.csv", 7),
    (2, "Bo", "m", "crm/a.csv", 3),
    (6, "Eve", "  ", "crm/b.csv", 2),
]

D0105 = "pos/2019/01/05/batch_0.csv"
D0505 = "pos/2019/05/05/batch_0.csv"
TRANSACTIONS = [
    (100, "2019-01-05 09:30:00", 1, "1", 1, None, D0105, 2),
    (100, "2019-01-05 09:30:00", 2, "1", 1, None, D0105, 3),
    (101, "2019-01-07 10:00:00", 1, "1", 2, 77, "pos/2019/01/07/batch_0.csv", 2),
    (102, "2019-07-01 11:00:00", 1, "10", 1, None, "pos/2019/07/01/batch_0.csv", 2),
    (103, "2020-01-06 12:00:00", 1, "2", 2, None, "pos/2020/01/06/batch_0.csv", 2),
    (104, "2019-03-03 08:00:00", 99, "1", 1, None, "pos/2019/03/03/batch_0.csv", 2),
    (105, "2019-10-05 08:00:00", 2, "1", 99, None, "pos/2019/10/05/batch_0.csv", 2),
    (105, "2019-10-05 08:00:00", 3, "2", 2, None, "pos/2019/10/05/batch_0.csv", 3),
    (106, "2019-05-05", 1, None, 1, None, D0505, 2),
    (107, "2019-05-05", 1, "two", 1, None, D0505, 3),
    (108, "05/06/19 08:00", 1, "1", 1, None, D0505, 4),
    (109, " 2019-05-05", 1, "1", 1, None, D0505, 5),
    (110, "2019-2-3", 1, "1", 1, None, D0505, 6),
    (111, "2091-01-01", 6, " +3 ", 5, None, "pos/2019/05/06/batch_0.csv", 2),
]


def write_feeds(spark, folder: str) -> str:
    """Write the three feeds as Parquet tables into ``folder``."""
    for name, rows, schema in (
        ("product_feed", PRODUCTS, schemas.PRODUCT_FEED),
        ("customer_feed", CUSTOMERS, schemas.CUSTOMER_FEED),
        ("transaction_feed", TRANSACTIONS, schemas.TRANSACTION_FEED),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
