"""A materialized view of revenue per category, updated only by an explicit refresh."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmart.operators.rows import cached
from reelmart.plans.revenue.sales import sales_by_film_category
from reelmart.sources import folders
from reelmart.sources.releases import finalize_releases, release
from reelmart.sources.tables import Tables
from reelmart.sources.versioned import VersionedFolder

SNAPSHOT_NAME = "rental_by_category"

_SHARED_COPY = f"{SNAPSHOT_NAME}.parquet"
_UNPOPULATED_SQL = (
    "SELECT '' AS category, 0::DECIMAL(18, 2) AS total_sales, false AS is_filled"
)


@dataclass(frozen=True)
class CategorySnapshot:
    """A category revenue snapshot stored in `folder`, unpopulated until the first refresh."""

    folder: VersionedFolder

    def read(self) -> DataFrame:
        """Read the snapshot. Raises `NotPublishedError` before the first refresh."""
        return self.folder.read(SNAPSHOT_NAME)

    def refresh(self, tables: Tables) -> None:
        """Overwrite the snapshot. A failed refresh leaves the previous version in place."""
        with cached(sales_by_film_category(tables)) as sales:
            if not sales.groupBy("category").count().filter(col("count") > 1).isEmpty():
                raise ValueError(f"{SNAPSHOT_NAME} must have one row per category")
            self.folder.replace(**{SNAPSHOT_NAME: sales})
        self._share(self.read().withColumn("is_filled", lit(True)))

    def register(self) -> None:
        """Register the snapshot as a temporary view. Queries fail until the first refresh.

        The view references a path rather than specific files, so it sees refreshes by any session.
        """
        spark = self.folder.spark
        path = f"{self.folder.root}/{_SHARED_COPY}"
        finalize_releases(spark, self.folder.root)
        if not folders.exists(spark, path):
            self._share(spark.sql(_UNPOPULATED_SQL))
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY VIEW {SNAPSHOT_NAME} AS
            SELECT inline(array(if(is_filled, struct(category, total_sales),
                                   raise_error('{SNAPSHOT_NAME} has not been refreshed yet'))))
            FROM parquet.`{path.replace("`", "``")}`
        """)

    def _share(self, df: DataFrame) -> None:
        with release(self.folder.spark, self.folder.root) as staging:
            df.write.parquet(staging.path(_SHARED_COPY))
