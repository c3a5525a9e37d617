"""Hash bucketing for repeated lookups of a few keys in a large static table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wavelift.session import materialize, get_parallelism

_BUCKET_COL = "key_bucket"


class BucketedTable:
    """A copy of a table partitioned by key hash. ``buckets`` defaults to the session's parallelism."""

    def __init__(self, rows: DataFrame, key: str, buckets: int | None = None):
        num_buckets = buckets or get_parallelism(rows.sparkSession)
        self._bucket = (
            pmod(xxhash64(key), lit(num_buckets)).cast("int").alias(_BUCKET_COL)
        )
        # Rebalancing keeps the file count per partition low while still splitting hot keys.
        bucketed_df = rows.select("*", self._bucket).hint("rebalance", _BUCKET_COL)
        self._rows = materialize(bucketed_df, [_BUCKET_COL])

    def near(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the buckets that ``keys`` hash to, pruning the other partitions."""
        bucket_ids = [
            bucket for (bucket,) in keys.select(self._bucket).distinct().collect()
        ]
        return self._rows.filter(col(_BUCKET_COL).isin(bucket_ids)).drop(_BUCKET_COL)
