"""Ingestion of text extracts.

Extracts are read as text and then converted, so a value that is none of its
type is reported with its original text instead of turning into NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelyard.sources.files import read_csv
from parcelyard.sources.tables import SOURCE_SCHEMAS

ROW_KEYS = {"shop_orders": ("order_id",), "customers": ("customer_id",), "order_items": ("order_id", "order_item_id")}


def _filled(column: str) -> Column:
    return F.col(column).isNotNull() & (F.col(column) != "")


def _failed(field: T.StructField) -> Column:
    return _filled(field.name) & F.col(field.name).try_cast(field.dataType).isNull()


def conversion_report(text: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Per column the number of filled values and of those that don't convert, from one pass over the table."""
    counts = text.agg(*[F.struct(F.count_if(_filled(f.name)).alias("filled_values"), F.count_if(_failed(f)).alias("cast_failures")).alias(f.name)
                        for f in schema.fields])
    rows = counts.select(F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("c"))
                                             for f in schema.fields])).alias("r"))
    return rows.select(F.lit(table).alias("table_name"), "r.column_name", "r.c.filled_values", "r.c.cast_failures")


def failed_values(text: DataFrame, table: str, schema: T.StructType, key: tuple[str, ...]) -> DataFrame:
    """Every value that doesn't convert: ``table_name``, ``column_name``, ``row_key`` and the ``original`` text."""
    failures = [F.when(_failed(f), F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("original"))) for f in schema.fields]
    return text.select(F.to_json(F.struct(*key)).alias("row_key"), F.explode(F.array_compact(F.array(*failures))).alias("f")).select(
        F.lit(table).alias("table_name"), "f.column_name", "row_key", "f.original")


def ingest_text_extracts(spark: SparkSession, folder: str, out_dir: str, tables: dict[str, tuple[str, ...]] = ROW_KEYS) -> DataFrame:
    """Convert the CSV folder of each table to its types, and stage the tables without any failure.

    ``tables`` names the key columns of each.  Writes ``staged/<table>`` for
    accepted tables, ``failed_values`` and the returned ``report`` under
    ``out_dir``.  Text columns never fail, and keep white space and leading zeros.
    """
    texts = {t: read_csv(spark, f"{folder}/{t}", T.StructType([T.StructField(f.name, T.StringType()) for f in SOURCE_SCHEMAS[t].fields])) for t in tables}
    reduce(DataFrame.unionByName, [failed_values(x, t, SOURCE_SCHEMAS[t], tables[t]) for t, x in texts.items()]).write.parquet(f"{out_dir}/failed_values")
    report = reduce(DataFrame.unionByName, [conversion_report(x, t, SOURCE_SCHEMAS[t]) for t, x in texts.items()])
    verdicts = report.groupBy("table_name").agg((F.sum("cast_failures") == 0).alias("table_accepted"))
    # One row per column of the declared tables.
    report.join(verdicts, "table_name").coalesce(1).write.parquet(f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    for row in report.where("table_accepted").select("table_name").distinct().collect():
        fields = SOURCE_SCHEMAS[row.table_name].fields
        texts[row.table_name].select(*[F.when(_filled(f.name) | F.lit(isinstance(f.dataType, T.StringType)), F.col(f.name)).cast(f.dataType).alias(f.name)
                                       for f in fields]).write.parquet(f"{out_dir}/staged/{row.table_name}")
    return report
