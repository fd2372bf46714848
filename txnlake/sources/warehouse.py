"""CSV snapshots for the warehouse: one metrics file per ingest date."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from txnlake.operators.metrics import METRIC_COLUMNS
from txnlake.schema import METRIC_KEYS, METRICS
from txnlake.session import create_local_df
from txnlake.sources.files import Folder
from txnlake.sources.tables import partition_glob, parse_partition_value

SNAPSHOT_PATH = "daily_metrics_csv/daily_metrics.csv"
# Follow RFC 4180. By default, Spark escapes with backslashes and trims whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Warehouse:
    """The export folder, laid out as `dt=<landing day>/daily_metrics_csv/daily_metrics.csv`."""

    spark: SparkSession
    path: str

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def export(self, metrics_df: DataFrame, days: Collection[str] = ()) -> None:
        """Overwrite the snapshot for each `ingest_dt` in `metrics_df`.

        A single Spark job writes all dates, and each snapshot is replaced atomically, so loaders
        never see a missing or partial file. Dates in `days` with no metrics get a header-only
        snapshot. All other snapshots are left unchanged.
        """
        columns = (*METRIC_KEYS, *METRIC_COLUMNS)
        export_df = metrics_df.select("ingest_dt", *columns).repartition("ingest_dt")
        with self.folder.workspace() as staging_dir:
            writer = export_df.sortWithinPartitions("ingest_dt", *METRIC_KEYS).write
            writer = writer.partitionBy("ingest_dt").option("maxRecordsPerFile", 0)
            writer.csv(f"{self.path}/{staging_dir}/days", **_CSV_OPTIONS)
            staged_files = self.folder.glob(f"{staging_dir}/days/ingest_dt=*/*.csv")
            file_by_day = {
                parse_partition_value(file, "ingest_dt"): file for file in staged_files
            }
            self.folder.install(
                {file: f"dt={day}/{SNAPSHOT_PATH}" for day, file in file_by_day.items()}
            )
        for day in set(days) - file_by_day.keys():
            self.folder.write_text(
                f"dt={day}/{SNAPSHOT_PATH}", ",".join(columns) + "\n"
            )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read exported metrics for the given dates (default: all), adding an `ingest_dt` column."""
        dir_glob = partition_glob(["dt"], {} if days is None else {"dt": days})
        files = [
            f"{self.path}/{file}"
            for file in self.folder.glob(f"{dir_glob}/{SNAPSHOT_PATH}")
        ]
        if not files:
            return create_local_df(self.spark, [], f"ingest_dt string, {METRICS}")
        metrics_df = self.spark.read.csv(
            files, METRICS, multiLine=True, lineSep="\n", **_CSV_OPTIONS
        )
        ingest_dt = regexp_extract(
            "_metadata.file_path", f"dt=([^/]+)/{SNAPSHOT_PATH}$", 1
        )
        return metrics_df.select(ingest_dt.alias("ingest_dt"), "*").fillna(
            "", list(METRIC_KEYS)
        )
