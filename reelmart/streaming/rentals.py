"""Tables maintained incrementally from the rental stream."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from reelmart.functions.dates import (
    to_micros,
    micros_between,
    utc_midnight,
    utc_month_label,
)
from reelmart.operators.batches import Batch
from reelmart.operators.intervals import merge_spans
from reelmart.operators.joins import join_skewed, make_key_filter
from reelmart.operators.rows import cached, explode_records, make_struct, union_all
from reelmart.plans.deliveries.lines import parse_delivery
from reelmart.plans.stock.availability import open_rentals, stock_status
from reelmart.schema import PAYMENT, RENTAL
from reelmart.session import run_concurrently
from reelmart.sources.extracts import get_valid_rows
from reelmart.sources.tables import Tables
from reelmart.sources.upkeep import key_range_partition
from reelmart.sources.versioned import REMOVED, Transaction, VersionedFolder
from reelmart.streaming.feed import TableFeed


class StockStatusFeed(TableFeed):
    """Maintains each inventory item's availability and current renter from raw rental lines.

    A state table tracks the rentals that were initially open or have been received since. Each
    batch resolves the latest version of its rentals and recomputes the status only for the items
    that those rentals reference now or referenced previously.
    """

    _LOANS = "tracked_loan"
    _KEY = ["rental_id", "inventory_id"]
    # Order matters: the first two columns determine the latest version of a rental.
    _DETAILS = ["last_update", "line_id", "customer_id", "rental_date", "return_date"]

    def __init__(self, folder: VersionedFolder, tables: Tables):
        self.copies = tables["inventory"].select("inventory_id")
        # Use the maximum line id so that the initial snapshot wins ties on last_update.
        snapshot_df = tables["rental"].withColumn("line_id", lit(2**63 - 1))
        self.original = snapshot_df.select(*self._KEY, *self._DETAILS)
        initial_status_df = stock_status(self.copies, snapshot_df)
        super().__init__(
            folder,
            "stock_status",
            initial_status_df,
            key_range_partition("inventory_id"),
        )
        folder.create_if_absent(self._LOANS, open_rentals(self.original), self.part)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_valid_rows(parse_delivery(stream, RENTAL)).select(
            *self._KEY, *self._DETAILS
        )

    def apply(self, batch: Batch, transaction: Transaction) -> None:
        changes_df = transaction.upsert(
            self._LOANS, self._loan_changes(batch), self._KEY, self.part
        )
        inventory_filter = make_key_filter(
            changes_df.select("inventory_id"), 2 * batch.size
        )
        status_df = stock_status(
            inventory_filter(self.copies),
            transaction.find(self._LOANS, inventory_filter),
        )
        transaction.upsert(self.name, status_df, ["inventory_id"], self.part)

    def _loan_changes(self, batch: Batch) -> DataFrame:
        """Return each incoming rental's latest version, plus a delete if its inventory id changed."""
        rental_filter = batch.only("rental_id")
        tracked_df = self.folder.find(self._LOANS, rental_filter)
        tracked_df = tracked_df.withColumn("former_copy", col("inventory_id"))
        current_id = col("current.inventory_id")
        previous_id = col("former_copy")
        change_records = explode_records(
            make_struct(inventory_id=current_id, removed=False),
            make_struct(inventory_id=previous_id, removed=True),
        )
        return (
            union_all([tracked_df, rental_filter(self.original), batch.rows])
            .groupBy("rental_id")
            .agg(
                F.max(struct(*self._DETAILS, "inventory_id")).alias("current"),
                F.max(previous_id).alias("former_copy"),
            )
            .select("*", change_records)
            .filter(~col(REMOVED) | (previous_id != current_id))
            .select(*self._KEY, *[f"current.{name}" for name in self._DETAILS], REMOVED)
        )


class CounterPaymentFeed(TableFeed):
    """Joins rentals to the payments made shortly after them, regardless of arrival order.

    Spark's stream-stream outer join requires a watermark, which would drop late rows and delay the
    newest rentals. Instead, an unpaid rental is written immediately with a null payment, and that
    placeholder is deleted when a match arrives. Payments that arrive before their rental are
    buffered in a second table.

    The input stream is the union of rentals and payments produced by `combine`.
    """

    _WAITING = "waiting_payment"
    _KEY = ["rental_id", "payment_id", "payment_date"]
    _LOAN = ["rental_id", "rental_date", "customer_id"]
    _PAYMENT = ["payment_id", "payment_date", "amount"]

    def __init__(self, folder: VersionedFolder, max_delay: timedelta):
        rental_fields = [RENTAL.schema[name] for name in self._LOAN]
        payment_fields = [PAYMENT.schema[name] for name in self._PAYMENT]
        schema = StructType([*rental_fields, *payment_fields])
        super().__init__(
            folder, "counter_payment", schema, key_range_partition("rental_id")
        )
        folder.create_if_absent(
            self._WAITING, StructType([RENTAL.schema["rental_id"], *payment_fields])
        )
        self.within = max_delay

    @classmethod
    def combine(cls, rentals_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        return union_all(
            [
                rentals_df.select(cls._LOAN),
                payments_df.select("rental_id", *cls._PAYMENT),
            ]
        )

    def apply(self, batch: Batch, transaction: Transaction) -> None:
        rental_filter = batch.only("rental_id")
        is_payment = isnotnull("payment_id")
        existing_df = self.folder.find(self.name, rental_filter).withColumn(
            "was_unpaid", ~is_payment
        )
        rentals_df = union_all([existing_df, batch.rows.filter(~is_payment)]).groupBy(
            self._LOAN
        )
        rentals_df = rentals_df.agg(bool_or("was_unpaid").alias("was_unpaid"))
        pending_df = self.folder.find(self._WAITING, rental_filter).withColumn(
            "was_waiting", lit(True)
        )
        payments_df = union_all([pending_df, batch.rows.filter(is_payment)]).select(
            pending_df.columns
        )
        with cached(rentals_df), cached(
            join_skewed(payments_df, rentals_df, ["rental_id"], "left")
        ) as joined_df:
            upsert = partial(transaction.upsert, keys=self._KEY, part=self.part)
            writes = [
                partial(upsert, self.name, self._match_changes(rentals_df, joined_df)),
                partial(upsert, self._WAITING, self._waiting_changes(joined_df)),
            ]
            run_concurrently(self.folder.spark, writes)

    def _match_changes(self, rentals_df: DataFrame, joined_df: DataFrame) -> DataFrame:
        """Return matches, placeholders for new unpaid rentals, and deletes for those now paid."""
        delay = micros_between("rental_date", "payment_date")
        matched_df = joined_df.filter(delay.between(0, to_micros(self.within)))
        paid_df = (
            matched_df.select("rental_id").distinct().withColumn(REMOVED, lit(True))
        )
        is_newly_paid = col("was_unpaid") & col(REMOVED)
        is_new_and_unpaid = isnull("was_unpaid") & isnull(REMOVED)
        placeholders_df = rentals_df.join(paid_df, "rental_id", "left").filter(
            is_newly_paid | is_new_and_unpaid
        )
        placeholders_df = placeholders_df.drop("was_unpaid")
        return union_all(
            [matched_df.select(*self._LOAN, *self._PAYMENT).distinct(), placeholders_df]
        )

    def _waiting_changes(self, joined_df: DataFrame) -> DataFrame:
        """Return new payments with no rental yet, and deletes for those whose rental has arrived."""
        changes_df = joined_df.withColumn(REMOVED, isnotnull("rental_date"))
        changes_df = changes_df.filter(col(REMOVED) == isnotnull("was_waiting"))
        return changes_df.select("rental_id", *self._PAYMENT, REMOVED).distinct()


class VisitFeed(TableFeed):
    """Sessionizes each customer's rentals into visits. A late rental may merge two existing visits.

    Visits are partitioned by end month, because a rental cannot affect a visit that ended more
    than `gap` before it.
    """

    _SCHEMA = (
        "customer_id bigint, visit_start timestamp, visit_end timestamp, rentals bigint"
    )
    _KEY = ["customer_id", "visit_end"]

    def __init__(self, folder: VersionedFolder, gap: timedelta):
        super().__init__(folder, "visit", StructType.fromDDL(self._SCHEMA))
        self.gap = gap

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "customer_id",
            col("rental_date").alias("visit_start"),
            col("rental_date").alias("visit_end"),
            lit(1).cast("long").alias("rentals"),
        )

    def month(self) -> Column:
        return utc_month_label(
            timestamp_micros(unix_micros("visit_start") - to_micros(self.gap))
        )

    def apply(self, batch: Batch, transaction: Transaction) -> None:
        customer_filter = batch.only("customer_id")
        is_in_range = col("visit_end") >= utc_midnight(
            date.fromisoformat(f"{min(batch.months)}-01")
        )
        months = [
            month
            for month in self.folder.parts(self.name)
            if month >= min(batch.months)
        ]
        existing_df = self.folder.find(
            self.name, lambda df: customer_filter(df.filter(is_in_range)), months
        )
        merged_df = merge_spans(
            existing_df.unionByName(batch.rows), *existing_df.columns, self.gap
        )
        changes_df = self._difference(existing_df, merged_df)
        transaction.upsert(
            self.name, changes_df, self._KEY, part=utc_month_label("visit_end")
        )

    def _difference(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        """Return new and updated visits, plus deletes for visits that were merged into others."""
        joined_df = before_df.select(*self._KEY, col("rentals").alias("before")).join(
            after_df, self._KEY, "full"
        )
        changes_df = joined_df.filter(~equal_null("before", "rentals"))
        return changes_df.select(*after_df.columns, isnull("rentals").alias(REMOVED))
