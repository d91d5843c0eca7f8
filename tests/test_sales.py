"""Monthly sales at the catalog entries that held, worked out by hand on made-up rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from churnlens.operators import cleaning, sales


def test_sales_take_the_entry_that_held(spark):
    events = spark.sql("""SELECT * FROM VALUES
        (1L, TIMESTAMP_NTZ'2014-01-05 00:00:00', 'buy_order', 7L), (1L, TIMESTAMP_NTZ'2014-01-05 00:00:00', 'buy_order', 7L),
        (2L, TIMESTAMP_NTZ'2014-02-10 00:00:00', 'buy_order', 7L), (CAST(NULL AS BIGINT), TIMESTAMP_NTZ'2014-02-20 00:00:00', 'buy_order', 7L),
        (2L, TIMESTAMP_NTZ'2014-02-21 00:00:00', 'buy_order', 99L), (2L, TIMESTAMP_NTZ'2014-02-21 00:00:00', 'product_page', 7L)
        AS t(user_id, event_timestamp, event_type, product_id)""")
    catalog = cleaning.clean_products(spark.createDataFrame([(7, "1.0", 1, 1, "10.00")], "product_id long, category_id_0 string, category_id_1 int, category_id_2 int, price string"))
    changes = spark.createDataFrame(
        [(7, "2.0", 1, 1, "12.5", "2014-02-10", "approved"), (7, "3.0", 1, 1, "12.5", "2014-02-10", "approved"), (7, "9.0", 1, 1, "99.0", "2014-02-11", "rejected"), (7, "", 1, 1, "", "2014-02-20", "approved")],
        "product_id long, category_id_0 string, category_id_1 int, category_id_2 int, price string, t string, status string",
    ).selectExpr("*", "CAST(t AS TIMESTAMP_NTZ) changed_at")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in sales.monthly_category_sales(events, catalog, changes).collect()}
    money = Decimal
    assert found == {
        (date(2014, 1, 1), 1): (2, 1, money("20.00"), money("20.00")),
        (date(2014, 2, 1), 3): (1, 1, money("12.50"), money("10.00")),
        (date(2014, 2, 1), None): (2, 1, money("0.00"), money("10.00")),
    }
