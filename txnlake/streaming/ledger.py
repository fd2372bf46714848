"""An index of the values a stream last aggregated for each transaction, used for retractions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from txnlake.operators.dedup import keep_first
from txnlake.session import create_local_df
from txnlake.sources.tables import load

_NUM_BUCKETS = 1 << 14
# Small Parquet pages let a lookup skip nearly all of a file.
_FILE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class TransactionIndex:
    """An LSM-style index keyed by `transaction_id`, in Parquet files sorted by the key's hash.

    Each batch writes one folder, and every `fan_in` folders are compacted into one at the next
    level. A level therefore has at most `fan_in` folders, the number of levels is logarithmic in
    the number of batches, and an entry is rewritten once per level. A batch overwrites only
    folders that earlier batches have compacted, which makes replays safe.
    """

    spark: SparkSession
    path: str
    columns: str
    fan_in: int = 8

    def enter(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's entries, compact any full levels, and return the entries as stored."""
        bucket = pmod(xxhash64("transaction_id"), lit(_NUM_BUCKETS))
        entries = batch_df.withColumns(
            {"bucket": bucket, "batch_id": lit(batch_id).cast("bigint")}
        )
        self._write(entries, 0, batch_id)
        level, segment_id = 0, batch_id
        while segment_id % self.fan_in == self.fan_in - 1:
            level_entries = self._read(
                [self._folder(level, slot) for slot in range(self.fan_in)]
            )
            level, segment_id = level + 1, segment_id // self.fan_in
            self._write(_get_latest_entries(level_entries), level, segment_id)
        return self._read([self._folder(0, batch_id)])

    def last_before(self, entries: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest entry before `batch_id` for each id in the given stored entries."""
        return _get_latest_entries(
            self.candidates(entries, batch_id).join(entries, "transaction_id", "semi")
        )

    def candidates(self, entries: DataFrame, batch_id: int) -> DataFrame:
        """Return earlier entries in the same buckets as `entries`. Parquet skips all other pages."""
        buckets = [
            str(row.bucket) for row in entries.select("bucket").distinct().collect()
        ]
        folders, level, segment_id = [], 0, batch_id if buckets else 0
        while segment_id:
            folders += [
                self._folder(level, slot) for slot in range(segment_id % self.fan_in)
            ]
            level, segment_id = level + 1, segment_id // self.fan_in
        return self._read(folders).filter(f"bucket IN ({', '.join(buckets) or 'NULL'})")

    def _folder(self, level: int, segment_id: int) -> str:
        return f"{self.path}/level-{level}-slot-{segment_id % self.fan_in}"

    def _write(self, entries: DataFrame, level: int, segment_id: int) -> None:
        writer = entries.sortWithinPartitions("bucket").write.options(**_FILE_OPTIONS)
        writer.parquet(self._folder(level, segment_id), mode="overwrite")

    def _read(self, folders: list[str]) -> DataFrame:
        schema = f"{self.columns}, bucket bigint, batch_id bigint"
        if not folders:
            return create_local_df(self.spark, [], schema)
        return load(self.spark, folders, "parquet", schema)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return keep_first(entries, ["transaction_id"], [desc("batch_id")])
