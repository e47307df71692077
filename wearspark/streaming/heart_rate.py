"""Daily heart-rate summary maintained from the sample stream.

Samples arrive as files.  Each micro-batch is parsed and de-duplicated, then compared
with the stored samples of the weeks it touches; only new samples are added, and only
the user-days they touch are summarised again.  Samples and summaries are weekly
tables, so the cost of a batch doesn't grow with the history.

Late samples (backlogs many days old) simply touch an older week, so no watermark
drops them.  Each batch comes into use as a whole, and a batch that runs again finds
its samples known already, so a stop and restart from the streaming checkpoint
neither loses nor double-counts a sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearspark.operators import canonical, daily
from wearspark.sources.samples import HEART_DAYS, add_samples
from wearspark.sources.tables import RAW_SCHEMAS
from wearspark.sources.weekly import NewVersion, WeeklyTables

SAMPLE_SCHEMA = "id bigint, date date, time timestamp_ntz, value bigint, zone string"


class DailyHeartRateState:
    """The state folder of one stream: the weekly tables, and each batch's updated summaries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Count the batch's new samples and write the summaries of the user-days they touch."""
        tables = NewVersion(self.spark, self.root, WeeklyTables.latest(self.spark, self.root))
        _, updated = add_samples(tables, canonical.heart_rate_zones(batch))
        if updated is not None:
            updated.write.mode("overwrite").parquet(f"{self.root}/daily_updates/batch_id={batch_id}")
            tables.commit()

    def current_summary(self) -> DataFrame:
        """The summary of every user-day so far."""
        tables = WeeklyTables.latest(self.spark, self.root)
        return daily.heart_rate_daily(self.spark.createDataFrame([], SAMPLE_SCHEMA)) if tables is None else tables.read(HEART_DAYS)


def run_heart_rate_daily_stream(spark: SparkSession, source_dir: str, state_root: str,
                                file_glob: str = "heart_rate_seconds*.parquet",
                                files_per_batch: int | None = None, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Process every sample file, or folder of part files, available under ``source_dir`` and return the current daily summary.

    Runs the stream with an available-now trigger (restartable from its
    checkpoint), then reads the maintained summary.  A batch takes files of ``bytes_per_batch`` in
    all, or ``files_per_batch`` files if that is given, so many small files don't make many batches.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    state = DailyHeartRateState(spark, state_root)
    stream = (
        spark.readStream.schema(RAW_SCHEMAS["heart_rate_seconds"])
        .option(*limit)
        .parquet(f"{source_dir.rstrip('/')}/{file_glob}")
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: state.apply_batch(df, batch_id))
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.current_summary()
