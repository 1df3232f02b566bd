"""Maintain a replica of the customer table from the change request stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.operators.batches import Batch
from reelmart.operators.rows import erase_partitioning
from reelmart.plans.maintenance.requests import filter_by_kind
from reelmart.plans.maintenance.updates import apply_changes, compute_net_changes
from reelmart.schema import CUSTOMER
from reelmart.sources.upkeep import key_range_partition
from reelmart.sources.versioned import Transaction, VersionedFolder
from reelmart.streaming.feed import TableFeed


class CustomerReplicaFeed(TableFeed):
    """Applies column-level updates that may arrive out of order.

    The state store holds the latest request per column for each updated customer, so a late
    request cannot overwrite a newer value but still updates its other columns.
    """

    output_mode = "update"

    def __init__(self, folder: VersionedFolder, customers_df: DataFrame):
        super().__init__(
            folder, "customer", customers_df, key_range_partition("customer_id")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Spark 4.1 fails to cache a batch that retains the sort order of its aggregation.
        return erase_partitioning(
            compute_net_changes(filter_by_kind(stream, "update"), CUSTOMER)
        )

    def apply(self, batch: Batch, txn: Transaction) -> None:
        existing_df = self.folder.find(self.name, batch.only("customer_id"))
        updated_df = apply_changes(
            existing_df, batch.rows, CUSTOMER, stamp=col("last_changed")
        )
        txn.upsert(self.name, updated_df, CUSTOMER.primary_key, self.part)
