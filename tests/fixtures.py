"""Small hand-made bank tables for unit tests.

The rows are made up for the tests. They pin band edges, ties, NULLs, bad
dates, unmatched keys on both sides and half-cent rounding. Customer 9 has no
account; account 10 has no customer.
"""

from __future__ import annotations

from decimal import Decimal

from churnlens.operators.cleaning import derive_labels
from churnlens.sources.tables import BANKCHURN, CUSTOMERINFO

D = Decimal

CUSTOMERS = [
    (1, "Anderson", 18, "Female", D("100000.00"), "North", "2019-10-01"),
    (2, "WILSON", 30, "Male", D("100000.00"), "North", "2018-12-31"),
    (3, "León", 31, "Female", D("50000.00"), "South", "2019-09-30"),
    (4, "Burton?", 50, "Male", D("80000.00"), "South", "2019-1-5"),
    (5, "H?", 51, "Female", D("20000.00"), "West", "2016-02-29"),
    (6, "O'Neil", 17, "Male", D("60000.00"), "West", "2017-11-15"),
    (7, "Onslow", None, "Female", D("70000.00"), "South", "2019-02-30"),
    (8, "Chen", 45, "Male", None, "North", "2018-06-01"),
    (9, "Mason", 40, "Female", D("30000.00"), "West", "2017-03-03"),
]

ACCOUNTS = [
    (1, 850, 3, D("0.00"), 1, 1, 1, 1),
    (2, 800, 4, D("1000.00"), 2, 1, 1, 0),
    (3, 799, 4, D("2000.00"), 1, 0, 0, 1),
    (4, 740, 3, D("3000.01"), 2, 1, 0, 1),
    (5, 670, 6, D("4000.00"), 3, 1, 1, 0),
    (6, 580, 7, D("500.00"), 1, 1, 1, 1),
    (7, 579, 5, D("90000.00"), 2, 0, 1, 0),
    (8, 299, None, D("1500.00"), 1, 1, 0, 0),
    (10, 851, 0, D("2500.00"), 4, 0, 0, 0),
]


def raw_customers(spark):
    return spark.createDataFrame(CUSTOMERS, CUSTOMERINFO)


def raw_accounts(spark):
    """Accounts with labels derived from their flags, as delivered."""
    flags = BANKCHURN.fields[:8]
    from pyspark.sql.types import StructType

    df = spark.createDataFrame(ACCOUNTS, StructType(flags))
    return derive_labels(
        df.withColumn("credit_card", df.customer_id.cast("string"))
        .withColumn("active_customer", df.customer_id.cast("string"))
        .withColumn("exit_customer", df.customer_id.cast("string"))
    )
