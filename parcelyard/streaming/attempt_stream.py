"""Delivery attempts landed as they arrive.

Good attempts are appended to a landing table and bad ones, with the rules
they break, to a quarantine table.  Both tables together remember what has
arrived, so a copy is recognised however late it comes.  Each micro-batch
writes to folders of its own and replaces them when it is repeated after a
stop; nothing is lost or doubled then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parcelyard.sources.tables import SOURCE_SCHEMAS, read_or_empty

ATTEMPTS = SOURCE_SCHEMAS["delivery_attempts"]
STORED = T.StructType([*ATTEMPTS.fields, T.StructField("failed_rules", T.ArrayType(T.StringType())), T.StructField("batch", T.LongType())])


def broken_rules() -> Column:
    """Names of the rules that an attempt breaks by itself; an empty array if it breaks none."""
    failed = F.coalesce(F.col("attempt_status") == "failed", F.lit(False))
    rules = {
        "driver_missing": F.col("driver_id").isNull(),
        "zone_length": F.coalesce(F.length("zone_id"), F.lit(0)) != 15,
        "attempt_number": F.coalesce(F.col("attempt_number"), F.lit(0)) < 1,
        "status": ~F.coalesce(F.col("attempt_status").isin("success", "failed"), F.lit(False)),
        "reason": failed != F.col("failed_reason_id").isNotNull(),
    }
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def start_attempt_landing(spark: SparkSession, attempts_path: str, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True, files_per_batch: int = 100) -> StreamingQuery:
    """Start the stream over the Parquet table at ``attempts_path``, a folder or a single file.

    Writes ``landed`` and ``quarantine`` under ``out_dir``.  A stream started
    again with the same folders goes on where the last one stopped.
    """
    # Streams take a single file only by a pattern, and this one matches just the path itself.
    pattern = f"{attempts_path[:-1]}[{attempts_path[-1]}]"
    stream = spark.readStream.schema(ATTEMPTS).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    def land(batch: DataFrame, batch_id: int) -> None:
        # What an interrupted try of this batch has written is replaced, so it doesn't count as seen.
        seen = landed_attempts(spark, out_dir, before=batch_id).select("attempt_id")
        new = batch.dropDuplicates(["attempt_id"]).join(seen, "attempt_id", "left_anti").withColumn("failed_rules", broken_rules())
        new.persist()
        try:
            for table, rows in (("landed", new.where(F.size("failed_rules") == 0)), ("quarantine", new.where(F.size("failed_rules") > 0))):
                rows.select(*ATTEMPTS.fieldNames(), "failed_rules").write.mode("overwrite").parquet(f"{out_dir}/{table}/batch={batch_id}")
        finally:
            new.unpersist()

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def landed_attempts(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """All attempts that have arrived, ``accepted`` or not, with ``failed_rules``; ``before`` leaves out that batch and later ones."""
    parts = [read_or_empty(spark, f"{out_dir}/{table}", STORED) for table in ("landed", "quarantine")]
    rows = parts[0].unionByName(parts[1])
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    return rows.drop("batch").withColumn("accepted", F.size("failed_rules") == 0)
