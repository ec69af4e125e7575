"""Declarative specs of the twelve raw entities.

Each spec lists the columns in extract order with their types, the key that
conforming deduplicates on, and the cleaning rule of each cleaned column:

* ``T``  - trim and map null tokens (``starmart.functions.text.clean_text``)
* ``Ti`` - ``T`` then title case per word
* ``U``  - ``T`` then upper case
* ``W``  - ``T`` then read a decimal number stored as text into a double

Columns without a rule pass through unchanged. The same spec drives the text
schema of the bronze layer, the typing of bronze rows, the conform step and the
duplicate report, so the entity list lives in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The column types used by the specs, built in Python (no round trip to the JVM parser).
_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
}


@dataclass(frozen=True)
class EntitySpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    rules: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self) -> StructType:
        return StructType([StructField(c, _TYPES[t], True) for c, t in self.columns])

    def text_schema(self) -> StructType:
        """All columns as text, as the bronze layer stores them."""
        return StructType([StructField(c, StringType(), True) for c, _ in self.columns])


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    out = []
    for part in spec.split(","):
        name, typ = part.split()
        out.append((name, typ))
    return tuple(out)


TS = "timestamp_ntz"

ADDRESS = EntitySpec(
    "address",
    _cols(
        "AddressID bigint, AddressLine1 string, AddressLine2 string, City string, StateProvinceID bigint, "
        f"PostalCode string, SpatialLocation string, rowguid string, ModifiedDate {TS}"
    ),
    ("AddressID",),
    {"AddressLine1": "T", "AddressLine2": "T", "PostalCode": "T", "City": "Ti"},
)

COUNTRY_REGION = EntitySpec(
    "country_region",
    _cols(f"CountryRegionCode string, Name string, ModifiedDate {TS}"),
    ("CountryRegionCode",),
    {"CountryRegionCode": "U", "Name": "Ti"},
)

CUSTOMER_ACCOUNT = EntitySpec(
    "customer_account",
    _cols(
        "CustomerID bigint, PersonID bigint, StoreID bigint, TerritoryID bigint, AccountNumber string, "
        f"rowguid string, ModifiedDate {TS}"
    ),
    ("CustomerID",),
    {"AccountNumber": "T"},
)

PERSON = EntitySpec(
    "person",
    _cols(
        "BusinessEntityID bigint, PersonType string, NameStyle int, Title string, FirstName string, "
        "MiddleName string, LastName string, Suffix string, EmailPromotion int, AdditionalContactInfo string, "
        f"Demographics string, rowguid string, ModifiedDate {TS}"
    ),
    ("BusinessEntityID",),
    {"Title": "T", "Suffix": "T", "FirstName": "Ti", "MiddleName": "Ti", "LastName": "Ti", "PersonType": "U"},
)

PRODUCT = EntitySpec(
    "product",
    _cols(
        "ProductID bigint, Name string, ProductNumber string, MakeFlag int, FinishedGoodsFlag int, Color string, "
        "SafetyStockLevel int, ReorderPoint int, StandardCost double, ListPrice double, Size string, "
        "SizeUnitMeasureCode string, WeightUnitMeasureCode string, Weight string, DaysToManufacture int, "
        "ProductLine string, Class string, Style string, ProductSubcategoryID bigint, ProductModelID bigint, "
        f"SellStartDate {TS}, SellEndDate {TS}, DiscontinuedDate {TS}, rowguid string, ModifiedDate {TS}"
    ),
    ("ProductID",),
    {"Name": "T", "ProductNumber": "T", "Size": "T", "Color": "Ti", "Weight": "W"},
)

PRODUCT_CATEGORY = EntitySpec(
    "product_category",
    _cols(f"ProductCategoryID bigint, Name string, rowguid string, ModifiedDate {TS}"),
    ("ProductCategoryID",),
    {"Name": "Ti"},
)

PRODUCT_SUBCATEGORY = EntitySpec(
    "product_subcategory",
    _cols(f"ProductSubcategoryID bigint, ProductCategoryID bigint, Name string, rowguid string, ModifiedDate {TS}"),
    ("ProductSubcategoryID",),
    {"Name": "Ti"},
)

SALES_ORDER_DETAIL = EntitySpec(
    "sales_order_detail",
    _cols(
        "SalesOrderID bigint, SalesOrderDetailID bigint, CarrierTrackingNumber string, OrderQty int, "
        "ProductID bigint, SpecialOfferID bigint, UnitPrice double, UnitPriceDiscount double, LineTotal double, "
        f"rowguid string, ModifiedDate {TS}"
    ),
    ("SalesOrderID", "SalesOrderDetailID"),
)

SALES_ORDER_HEADER = EntitySpec(
    "sales_order_header",
    _cols(
        f"SalesOrderID bigint, RevisionNumber int, OrderDate {TS}, DueDate {TS}, ShipDate {TS}, Status int, "
        "OnlineOrderFlag int, SalesOrderNumber string, PurchaseOrderNumber string, AccountNumber string, "
        "CustomerID bigint, SalesPersonID bigint, TerritoryID bigint, BillToAddressID bigint, "
        "ShipToAddressID bigint, ShipMethodID bigint, CreditCardID bigint, CreditCardApprovalCode string, "
        "CurrencyRateID bigint, SubTotal double, TaxAmt double, Freight double, TotalDue double, "
        f"Comment string, rowguid string, ModifiedDate {TS}"
    ),
    ("SalesOrderID",),
)

SALES_PERSON = EntitySpec(
    "sales_person",
    _cols(
        "BusinessEntityID bigint, TerritoryID bigint, SalesQuota double, Bonus double, CommissionPct double, "
        f"SalesYTD double, SalesLastYear double, rowguid string, ModifiedDate {TS}"
    ),
    ("BusinessEntityID",),
)

SALES_TERRITORY = EntitySpec(
    "sales_territory",
    _cols(
        "TerritoryID bigint, Name string, CountryRegionCode string, Group string, SalesYTD double, "
        f"SalesLastYear double, CostYTD double, CostLastYear double, rowguid string, ModifiedDate {TS}"
    ),
    ("TerritoryID",),
    {"Name": "Ti", "CountryRegionCode": "U", "Group": "T"},
)

STATE_PROVINCE = EntitySpec(
    "state_province",
    _cols(
        "StateProvinceID bigint, StateProvinceCode string, CountryRegionCode string, "
        f"IsOnlyStateProvinceFlag int, Name string, TerritoryID bigint, rowguid string, ModifiedDate {TS}"
    ),
    ("StateProvinceID",),
    {"StateProvinceCode": "U", "CountryRegionCode": "U", "Name": "Ti"},
)

# Employees are not among the twelve extracts the warehouse loads; the spec is
# kept so that an employee extract can be conformed by the same operator.
EMPLOYEE = EntitySpec(
    "employee",
    _cols(
        "BusinessEntityID bigint, NationalIDNumber string, LoginID string, OrganizationNode string, "
        f"OrganizationLevel int, JobTitle string, BirthDate {TS}, MaritalStatus string, Gender string, "
        f"HireDate {TS}, SalariedFlag int, VacationHours int, SickLeaveHours int, CurrentFlag int, "
        f"rowguid string, ModifiedDate {TS}"
    ),
    ("BusinessEntityID",),
    {"NationalIDNumber": "T", "LoginID": "T", "JobTitle": "Ti", "MaritalStatus": "U", "Gender": "U",
     "VacationHours": "N", "SickLeaveHours": "N"},
)

# Shipments recorded by the warehouses, read by the fulfilment report only.
ORDER_SHIPMENT = EntitySpec(
    "order_shipment",
    _cols(f"ShipmentID bigint, SalesOrderID bigint, ShipDate {TS}, rowguid string, ModifiedDate {TS}"),
    ("ShipmentID",),
)

# Extracts that are conformed on demand but not loaded into the warehouse layers.
OTHER_ENTITIES: dict[str, EntitySpec] = {s.name: s for s in (EMPLOYEE, ORDER_SHIPMENT)}

# The twelve raw entities in load order.
ENTITIES: dict[str, EntitySpec] = {
    s.name: s
    for s in (
        ADDRESS,
        COUNTRY_REGION,
        CUSTOMER_ACCOUNT,
        PERSON,
        PRODUCT,
        PRODUCT_CATEGORY,
        PRODUCT_SUBCATEGORY,
        SALES_ORDER_DETAIL,
        SALES_ORDER_HEADER,
        SALES_PERSON,
        SALES_TERRITORY,
        STATE_PROVINCE,
    )
}
