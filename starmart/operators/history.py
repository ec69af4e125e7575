"""Dated history of customer accounts (slowly changing dimension, type 2).

Rows are cleaned as for the conformed customer table, then one version is kept
per (CustomerID, ModifiedDate) under the latest-row tie rules. Versions are
numbered per customer in ModifiedDate order (null first) with the distributed
position operator (its per-customer offsets are joined by a shuffle, never
broadcast, since they grow with the customers), and each version's ``valid_to`` is the next version's
``valid_from``, found by an equi-join on (CustomerID, version + 1). No step
sorts all versions of a customer in one task, so a customer with a very long
history does not skew the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.conform import clean_entity
from starmart.operators.dedup import latest_rows
from starmart.operators.ranking import ordered_position
from starmart.specs import CUSTOMER_ACCOUNT

HISTORY_COLUMNS = (
    "CustomerID",
    "version",
    "PersonID",
    "StoreID",
    "TerritoryID",
    "AccountNumber",
    "valid_from",
    "valid_to",
    "is_current",
)


def customer_history(customer_account: DataFrame) -> DataFrame:
    cleaned = clean_entity(CUSTOMER_ACCOUNT, customer_account)
    versions = latest_rows(cleaned, ["CustomerID", "ModifiedDate"], CUSTOMER_ACCOUNT.column_names)
    numbered = ordered_position(
        versions,
        [F.col("ModifiedDate").asc_nulls_first()],
        groups=["CustomerID"],
        position_col="_pos",
        size_col="_versions",
        few_groups=False,
    )
    numbered = numbered.withColumn("version", (F.col("_pos") + 1).cast("int"))
    following = numbered.select(
        F.col("CustomerID").alias("_next_customer"),
        (F.col("version") - 1).alias("_next_of"),
        F.col("ModifiedDate").alias("valid_to"),
    )
    # The null-safe key keeps a null CustomerID as one customer.
    joined = numbered.join(
        following,
        F.col("CustomerID").eqNullSafe(F.col("_next_customer")) & (F.col("version") == F.col("_next_of")),
        "left",
    )
    return joined.select(
        "CustomerID",
        "version",
        "PersonID",
        "StoreID",
        "TerritoryID",
        "AccountNumber",
        F.col("ModifiedDate").alias("valid_from"),
        "valid_to",
        (F.col("version") == F.col("_versions")).alias("is_current"),
    )
