"""Streaming maintenance of the silver order lines and of daily revenue.

Order lines arrive as files in a landing folder, read by Structured Streaming
with the entity's declared schema. Each micro-batch is written as a delta of
the silver line table (``foreachBatch`` over ``starmart.plans.incremental``) and
readers merge the versions under the latest-row rule, so late, repeated or
revised rows never lose the latest version and nothing is doubled; every few
versions are merged into one.

Daily revenue is kept by differences. For the orders in a micro-batch, the lines
before and after it are summed, and what changed is added to the dates of these
orders. The work thus follows the micro-batch, not the days that it touches. Sums
are exact decimals, so adding differences gives what a full count gives. No
watermark drops anything: a line arriving months after its order date still
updates that date.

Lines and differences of a micro-batch are committed together. The streaming
checkpoint records which files were read, the version log which micro-batches were
merged, so one that is replayed after a crash is skipped instead of merged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.money import MONEY_TYPE, as_money, to_double
from starmart.operators.dedup import survivor_order
from starmart.plans.incremental import DELTA, OrderStore
from starmart.specs import SALES_ORDER_DETAIL

LINES, DAILY = "sales_order_detail", "daily_revenue"
#: Sums and counts that differences add up to; ``amounts`` counts the lines with an amount.
DAILY_SCHEMA = f"order_date date, revenue {MONEY_TYPE}, amounts bigint, line_count bigint"


def read_order_line_stream(spark: SparkSession, landing: str, file_format: str = "parquet", files_per_batch: int = 1):
    """Order lines arriving in ``landing`` as a stream with the declared line schema."""
    return (
        spark.readStream.format(file_format)
        .schema(SALES_ORDER_DETAIL.schema())
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
    )


class LineStore:
    """Silver order lines maintained from a stream, and daily revenue if ``header`` gives the orders.

    Daily revenue needs the header from the first micro-batch on, with the same orders throughout.
    """

    def __init__(
        self, spark: SparkSession, location: str, header: DataFrame | None = None, compact_every: int = 8
    ):
        self.store = OrderStore(spark, location, compact_every=compact_every)
        self.log = self.store.silver
        self.header = header

    def current_lines(self) -> DataFrame:
        return self.store.current(LINES)

    def current_daily(self) -> DataFrame:
        """One row per order date that has lines; revenue is null where no line has an amount."""
        return self._daily_sums().where("line_count > 0").select(
            "order_date", F.when(F.col("amounts") > 0, to_double("revenue")).alias("revenue"), "line_count"
        )

    def _daily_sums(self, below: int | None = None) -> DataFrame:
        """Sums per order date of all differences, or of those in versions below a level."""
        sums = [F.sum(c).alias(c) for c in ("revenue", "amounts", "line_count")]
        return self.log.scan(DAILY, StructType.fromDDL(DAILY_SCHEMA), below).groupBy("order_date").agg(*sums)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: upsert the micro-batch and add its differences, both or neither."""
        if batch_id in self.log.committed():
            return
        lines = self.store.conformed(LINES, batch)
        self.store.write_silver(LINES, lines)
        if self.header is not None:
            self.log.write(DAILY, self._differences(lines))
        self.log.commit(batch_id, DELTA)
        if level := self.log.due(self.store.compact_every):
            self.store.compact(LINES, level)
            if self.header is not None:
                self.log.write(DAILY, self._daily_sums(level))
            self.log.commit(batch_id, str(level))

    def _differences(self, lines: DataFrame) -> DataFrame:
        """What new ``lines`` change in each order date's sums.

        A key has one stored and one new line at most. Only where the new one wins do the
        sums change: it is added, and the stored one that it replaces is taken away.
        """
        new, columns = lines.select(*SALES_ORDER_DETAIL.column_names), SALES_ORDER_DETAIL.column_names
        before = self.store.merged(LINES, new.select("SalesOrderID").distinct())
        both = before.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
        place = F.row_number().over(
            Window.partitionBy(*SALES_ORDER_DETAIL.key).orderBy(*survivor_order(columns, SALES_ORDER_DETAIL.key), "_new")
        )
        placed = both.withColumn("_place", place).where((F.col("_place") == 1) == F.col("_new"))
        signed = placed.select("SalesOrderID", "LineTotal", F.when(F.col("_new"), 1).otherwise(-1).alias("sign"))
        dates = self.header.select("SalesOrderID", F.to_date("OrderDate").alias("order_date")).where("order_date is not null")
        amount = F.when(F.col("sign") > 0, as_money("LineTotal")).otherwise(-as_money("LineTotal"))
        return signed.join(dates, "SalesOrderID").groupBy("order_date").agg(
            F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
            F.coalesce(F.sum(F.when(F.col("LineTotal").isNotNull(), F.col("sign"))), F.lit(0)).alias("amounts"),
            F.sum("sign").alias("line_count"),
        )


def run_line_stream(
    spark: SparkSession,
    landing: str,
    store: LineStore,
    checkpoint: str,
    file_format: str = "parquet",
    files_per_batch: int = 1,
) -> None:
    """Process every file that has arrived in ``landing`` (available-now trigger), then stop.

    Calling it again with the same ``checkpoint`` resumes with the files that
    arrived since; the store must always be used with the same checkpoint.
    """
    (
        read_order_line_stream(spark, landing, file_format, files_per_batch)
        .writeStream.foreachBatch(store.merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
