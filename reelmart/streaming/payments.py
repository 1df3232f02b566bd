"""Tables maintained incrementally from the payment stream."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from reelmart.functions.dates import month_label, utc_date, utc_month, utc_month_label
from reelmart.operators.batches import Batch
from reelmart.plans.billing.rewards import RewardThresholds, spending_aggregates
from reelmart.plans.deliveries.lines import parse_delivery, quarantine
from reelmart.plans.revenue.sales import sales_aggregates
from reelmart.plans.warehouse.facts import PAYMENT_COLUMNS, with_inventory_columns
from reelmart.plans.warehouse.layout import get_star_table_schema
from reelmart.schema import PAYMENT, TEXT
from reelmart.session import run_concurrently
from reelmart.sources.extracts import get_valid_rows
from reelmart.sources.tables import Tables
from reelmart.sources.versioned import REMOVED, Transaction, VersionedFolder
from reelmart.streaming.feed import TableFeed


class MonthPartitionedFeed(TableFeed):
    """A feed whose target table is partitioned by the month of `payment_date`."""

    def month(self) -> Column:
        return utc_month_label("payment_date")

    def unseen(
        self, payments_df: DataFrame, batch: Batch, keys: Sequence[str]
    ) -> DataFrame:
        """Return distinct payments whose keys are not yet stored. Stored rows are only scanned."""
        existing_keys_df = (
            self.folder.read(self.name, batch.months)
            .select(*keys)
            .transform(batch.only(*keys))
        )
        return payments_df.distinct().join(
            batch.small(existing_keys_df), list(keys), "left_anti"
        )


class PaymentLandingFeed(MonthPartitionedFeed):
    """Parses and deduplicates raw payment lines into a typed table partitioned by month."""

    def __init__(self, folder: VersionedFolder):
        super().__init__(folder, "payment", PAYMENT.schema.add("payment_month", TEXT))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_delivery(stream, PAYMENT)

    def apply(self, batch: Batch, txn: Transaction) -> None:
        new_payments_df = self.unseen(
            get_valid_rows(batch.rows).select(PAYMENT.columns), batch, PAYMENT.columns
        )
        output_df = new_payments_df.withColumn("payment_month", self.month())
        writes = [
            partial(txn.append, self.name, output_df, self.month()),
            partial(quarantine, txn, batch),
        ]
        run_concurrently(self.folder.spark, writes)


class PaymentFactFeed(MonthPartitionedFeed):
    """Appends each payment to the fact table once, enriched with its inventory item and film."""

    def __init__(self, folder: VersionedFolder, tables: Tables):
        super().__init__(folder, "fact_payment", get_star_table_schema("fact_payment"))
        self.tables = tables

    def apply(self, batch: Batch, txn: Transaction) -> None:
        new_payments_df = self.unseen(batch.rows, batch, ["payment_id", "payment_date"])
        facts_df = with_inventory_columns(new_payments_df, batch, self.tables).select(
            PAYMENT_COLUMNS
        )
        txn.append(self.name, facts_df, self.month())


class StoreRevenueFeed(MonthPartitionedFeed):
    """Maintains daily revenue per store. A late payment updates the totals in its month partition."""

    _SCHEMA = "store_id bigint, fdate date, payments bigint, total_sales decimal(18,2)"

    def __init__(self, folder: VersionedFolder, tables: Tables):
        super().__init__(folder, "store_revenue", StructType.fromDDL(self._SCHEMA))
        self.tables = tables

    def apply(self, batch: Batch, txn: Transaction) -> None:
        new_sales_df = with_inventory_columns(batch.rows, batch, self.tables).select(
            "store_id",
            utc_date("payment_date").alias("fdate"),
            lit(1).alias("payments"),
            col("amount").alias("total_sales"),
        )
        totals_df = (
            self.folder.read(self.name, batch.months)
            .unionByName(new_sales_df.filter(isnotnull("store_id")))
            .groupBy("store_id", "fdate")
            .agg(*sales_aggregates())
        )
        txn.replace_parts(self.name, totals_df, month_label("fdate"), batch.months)


class RewardsFeed(TableFeed):
    """Maintains the customers eligible for each month's reward. A refund can revoke eligibility."""

    output_mode = "update"
    _SCHEMA = """
        customer_id bigint, payment_month string, email string,
        payments bigint, total_amount decimal(18,2)
    """

    def __init__(
        self, folder: VersionedFolder, tables: Tables, thresholds: RewardThresholds
    ):
        super().__init__(folder, "reward", StructType.fromDDL(self._SCHEMA))
        self.customers = tables["customer"]
        self.thresholds = thresholds

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Payment counts never decrease, so customers failing the count check have no row to delete.
        monthly_groups = stream.groupBy(
            "customer_id", utc_month("payment_date").alias("month")
        )
        return monthly_groups.agg(*spending_aggregates()).filter(
            self.thresholds.pays_often()
        )

    def apply(self, batch: Batch, txn: Transaction) -> None:
        updates_df = self.customers.join(batch.small(batch.rows), "customer_id").select(
            "customer_id",
            month_label("month").alias("payment_month"),
            "email",
            "payments",
            "total_amount",
            (~self.thresholds.pays_much()).alias(REMOVED),
        )
        keys = ["customer_id", "payment_month"]
        txn.upsert(self.name, updates_df, keys, part=col("payment_month"))
