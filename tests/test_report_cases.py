"""Hand-computed cases of the reports on costs, discounts, shipments, places and the sales cube. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans import cube, products, shipping
from starmart.specs import PRODUCT
from tests.ministar import dim_date, dim_product, fact

AT = dt.datetime


def versions(spark, rows):
    """Product rows (key, cost, modified) with all other columns null."""
    given = spark.createDataFrame(rows, "ProductID bigint, StandardCost double, ModifiedDate timestamp_ntz")
    return given.select(*(F.col(c.name) if c.name in given.columns else F.lit(None).cast(c.dataType).alias(c.name) for c in PRODUCT.schema()))


def test_lines_cost_what_the_product_cost_at_order_time(spark):
    """Two orders of one day, before and after a new cost; one before all versions; a repeated version."""
    times = [AT(2024, 2, 1, 9), AT(2024, 2, 1, 15), AT(2023, 12, 5)]
    lines = fact(spark, [{"date": t.date(), "amount": 20, "order": i} for i, t in enumerate(times)])
    orders = spark.createDataFrame(list(enumerate(times)), "SalesOrderID bigint, OrderDate timestamp_ntz")
    costs = versions(spark, [(1, 5.0, AT(2024, 1, 1)), (1, 6.0, AT(2024, 2, 1, 12)), (1, 6.0, AT(2024, 2, 1, 12))])
    days = dim_date(spark, [t.date() for t in times])
    got = products.category_profit_at_order_cost(lines.join(orders, "SalesOrderID"), costs, dim_product(spark, [(1, "P", "Bikes", 9.0)]), days)
    assert sorted(map(tuple, got.collect())) == [(2023, 12, "Bikes", 20.0, 5.0, 15.0, 75.0), (2024, 2, "Bikes", 40.0, 11.0, 29.0, 72.5)]


def test_discounts_by_band_and_offer(spark):
    day = dt.date(2024, 3, 1)
    lines = fact(spark, [{"date": day, "amount": a, "qty": q, "product": p} for a, q, p in ((190, 2, 1), (90, 1, 1), (100, 1, 1), (80, 1, 2), (50, 1, 1))])
    prices = [(1, 100.0, 0.05, 7), (2, 100.0, 0.10, 7), (3, 100.0, 0.0, None), (4, 100.0, 0.2, 7), (5, 50.0, -0.1, None)]
    prices = spark.createDataFrame(prices, "SalesOrderDetailID bigint, UnitPrice double, UnitPriceDiscount double, SpecialOfferID bigint")
    lines = lines.drop("UnitPrice", "UnitPriceDiscount").join(prices, "SalesOrderDetailID")
    catalogue = dim_product(spark, [(1, "P", "Bikes", 1.0), (2, "Q", None, 1.0)])
    got = {tuple(r)[1:4]: tuple(r)[4:] for r in products.discount_impact(lines, catalogue, dim_date(spark, [day])).collect()}
    assert got == {
        ("Bikes", "Up to 5%", 7): (1, 190.0, 10.0),
        ("Bikes", "Up to 10%", 7): (1, 90.0, 10.0),
        ("Bikes", "No Discount", None): (2, 150.0, -5.0),
        (None, "Over 10%", 7): (1, 80.0, 20.0),
    }


def test_days_to_ship_and_late_shipments(spark):
    """An order shipped in two parts, one of them late; shipments before their order, unsent, of an unknown order or territory."""
    orders = [(1, AT(2024, 5, 1, 23), AT(2024, 5, 13), 4), (2, AT(2024, 5, 2), AT(2024, 5, 9), 4), (3, AT(2024, 5, 2), AT(2024, 5, 9), 99)]
    orders = spark.createDataFrame(orders, "SalesOrderID bigint, OrderDate timestamp_ntz, DueDate timestamp_ntz, TerritoryID bigint")
    sent = [(1, AT(2024, 5, 13, 18)), (1, AT(2024, 5, 14, 1)), (2, AT(2024, 5, 1)), (2, None), (3, AT(2024, 5, 4)), (8, AT(2024, 5, 4))]
    sent = spark.createDataFrame(sent, "SalesOrderID bigint, ShipDate timestamp_ntz")
    territories = spark.createDataFrame([(4, "North")], "TerritoryKey bigint, Territory string")
    assert [tuple(r) for r in shipping.order_fulfilment_delays(sent, orders, territories).collect()] == [(2024, 5, 4, "North", 2, 12.5, 1)]


def test_places_keep_sales_with_missing_links(spark):
    """Equal city names in two states, an address without state, a state without country, and an unknown address."""
    day = dt.date(2024, 3, 1)
    lines = fact(spark, [{"date": day, "amount": 10, "order": o, "customer": c} for o, c in ((1, 1), (1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, 3))])
    to = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3), (5, 4), (6, 77)], "SalesOrderID bigint, ShipToAddressID bigint")
    address = spark.createDataFrame([(1, "Bath", 1), (2, "Bath", 2), (3, "Rye", None), (4, "Ulm", 3)], "AddressID bigint, City string, StateProvinceID bigint")
    state = spark.createDataFrame([(1, "Somerset", "GB"), (2, "Maine", "US"), (3, "Nowhere", "XX")], "StateProvinceID bigint, Name string, CountryRegionCode string")
    country = spark.createDataFrame([("GB", "Britain"), ("US", "America")], "CountryRegionCode string, Name string")
    got = shipping.sales_by_ship_location(lines.join(to, "SalesOrderID"), shipping.ship_locations(address, state, country))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("GB", "Britain", 1, "Somerset", "Bath", 30.0, 2, 1), ("US", "America", 2, "Maine", "Bath", 10.0, 1, 1), (None, None, None, None, "Rye", 10.0, 1, 1),
         ("XX", None, 3, "Nowhere", "Ulm", 10.0, 1, 1), (None, None, None, None, None, 10.0, 1, 1)], key=str
    )


def test_cube_counts_customers_once_per_row(spark):
    """One customer buys in two months; unknown territories and categories are groups of their own."""
    days = [dt.date(2024, 1, 5), dt.date(2024, 2, 5)]
    lines = [{"date": d, "amount": 10, "order": i, "customer": 1, "territory": 1, "product": 1, "qty": 2} for i, d in enumerate(days)]
    lines.append({"date": days[1], "amount": 5, "order": 9, "customer": 2, "territory": None, "product": 2})
    territories = spark.createDataFrame([(1, "North")], "TerritoryKey bigint, Territory string")
    rows = cube.sales_cube(fact(spark, lines), dim_product(spark, [(1, "P", "Bikes", 1.0)]), territories, dim_date(spark, days)).collect()
    of = {(r.Period, r.AllTerritories, r.Territory, r.AllCategories, r.Category): (r.Revenue, r.Units, r.Orders, r.Customers) for r in rows}
    assert len(of) == len(rows)
    assert of["All", True, None, True, None] == of["2024", True, None, True, None] == (25.0, 5, 3, 2)
    assert of["2024-02", True, None, True, None] == (15.0, 3, 2, 2)
    assert of["2024", False, "North", False, "Bikes"] == of["All", True, None, False, "Bikes"] == (20.0, 4, 2, 1)
    assert of["All", False, None, False, None] == of["2024-02", True, None, False, None] == (5.0, 1, 1, 1)
    assert ("2024-01", False, None, True, None) not in of
