"""Weather landing as a Structured Streaming query.

Stored API responses arrive as Parquet files in a folder.  Each micro-batch
is handed to the batch landing job through ``foreachBatch``; the landing
table is the only state, and the query's checkpoint in the shared folder
makes a restarted stream resume where it stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelyard.plans.weather_landing import land_weather
from parcelyard.sources.tables import SOURCE_SCHEMAS


def start_weather_landing(spark: SparkSession, responses_dir: str, landing_path: str,
                          landed_dirs: list[str], zones: DataFrame, checkpoint_dir: str,
                          side_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; each micro-batch lands its responses into ``landing_path``.

    ``landed_dirs`` lists Parquet folders already holding landed weather;
    their zones are skipped.  What the stream itself has landed is skipped by
    zone and day, so a zone whose days arrive in several micro-batches gets
    them all.  If two micro-batches hold the same zone-day, the first one stays.
    """
    stream = (spark.readStream.schema(SOURCE_SCHEMAS["weather_responses"])
              .option("maxFilesPerTrigger", 100).parquet(responses_dir))

    def land(batch: DataFrame, batch_id: int) -> None:
        landed = spark.createDataFrame([], "zone_id string")
        for path in landed_dirs:
            landed = landed.unionByName(spark.read.parquet(path).select("zone_id"))
        try:
            landed_days = spark.read.parquet(landing_path).select("zone_id", "date")
        except AnalysisException as missing:  # before the first append
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            landed_days = None
        land_weather(spark, batch, landed, zones, landing_path, f"{side_dir.rstrip('/')}/batch={batch_id}",
                     landed_days=landed_days)

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
