"""Where orders are shipped to, and how long they take to leave."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import exact_sum, round2, to_double
from starmart.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def ship_locations(address: DataFrame, state: DataFrame, country: DataFrame) -> DataFrame:
    """City, state and country of every address; what a missing link leaves unknown is null."""
    states = state.select("StateProvinceID", F.col("Name").alias("StateProvince"), "CountryRegionCode")
    countries = country.select("CountryRegionCode", F.col("Name").alias("Country"))
    return (
        address.select(F.col("AddressID").alias("ShipToAddressID"), "City", "StateProvinceID")
        .join(states, "StateProvinceID", "left")
        .join(countries, "CountryRegionCode", "left")
    )


def sales_by_ship_location(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue, orders and customers per place that orders are shipped to.

    ``fact`` carries the orders' ``ShipToAddressID``. Lines are summed per order, where the
    fact is already partitioned, and orders per customer and place. Both distinct counts are
    then plain counts, and a customer with very many orders is one row per place.
    """
    place = ["CountryRegionCode", "Country", "StateProvinceID", "StateProvince", "City"]
    orders = fact.groupBy("SalesOrderID", "CustomerKey", "ShipToAddressID").agg(exact_sum("LineTotal").alias("_rev"))
    per_customer = (
        orders.join(locations, "ShipToAddressID", "left")
        .groupBy(*place, "CustomerKey")
        .agg(F.sum("_rev").alias("_rev"), F.count("SalesOrderID").alias("_orders"))
    )
    return per_customer.groupBy(*place).agg(
        to_double(F.sum("_rev")).alias("Revenue"),
        F.sum("_orders").alias("Orders"),
        F.count("CustomerKey").alias("Customers"),
    )


def order_fulfilment_delays(shipment: DataFrame, header: DataFrame, dim_territory: DataFrame) -> DataFrame:
    """Shipments, mean days to ship and late shipments per order month and territory.

    Dates are compared without their time of day. Shipments dated before their order are
    errors of the source: they are left out, and their number is logged. One pass over the
    shipments gives both; its result, a row per month and territory, is checkpointed.
    """
    ordered, shipped = F.to_date("OrderDate"), F.to_date("ShipDate")
    orders = header.select("SalesOrderID", "OrderDate", "DueDate", F.col("TerritoryID").alias("TerritoryKey"))
    sent = shipment.where(F.col("ShipDate").isNotNull()).select("SalesOrderID", "ShipDate")
    valid = shipped >= ordered
    ensure_checkpoint_dir(shipment.sparkSession)
    monthly = (
        sent.join(orders, "SalesOrderID", "inner")
        .groupBy(F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month"), "TerritoryKey")
        .agg(
            F.count_if(valid).alias("Shipments"),
            F.sum(F.when(valid, F.datediff(shipped, ordered))).alias("_days"),
            F.count_if(valid & (shipped > F.to_date("DueDate"))).alias("LateShipments"),
            F.count_if(shipped < ordered).alias("_early"),
        )
        .checkpoint()
    )
    early = monthly.agg(F.coalesce(F.sum("_early"), F.lit(0))).first()[0]
    log.warning("%d shipments are dated before their order and were left out", early)
    return (
        monthly.where(F.col("Shipments") > 0)
        .join(dim_territory.select("TerritoryKey", "Territory"), "TerritoryKey", "inner")
        .select(
            "Year",
            "Month",
            "TerritoryKey",
            "Territory",
            "Shipments",
            round2(F.col("_days") / F.col("Shipments")).alias("AvgDaysToShip"),
            "LateShipments",
        )
    )
