"""Writers: tables, outgoing message payloads and the run-history log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

RUN_HISTORY = T.StructType(
    [
        T.StructField("procedure_type", T.StringType()),
        T.StructField("modified_field", T.StringType()),
        T.StructField("suggestion_count", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as one table; overwrite keeps a retried job idempotent."""
    df.write.mode(mode).format(fmt).options(**options).save(path)
    return path


def kafka_records(payloads: DataFrame) -> DataFrame:
    """Kafka record layout of payload rows: id as key, ``value`` as body, other columns as headers."""
    tags = [c for c in payloads.columns if c not in ("id", "value")]
    headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("binary").alias("value")) for c in tags])
    return payloads.select(F.col("id").alias("key"), "value", headers.alias("headers"))


def write_messages(payloads: DataFrame, sink: str, fmt: str = "parquet", **options: str) -> None:
    """Send ``(id, ..., value)`` payload rows to a message sink or a folder.

    With ``fmt='kafka'`` the id becomes the message key, ``value`` the body and every
    other column (such as procedure and consumer type) a message header (pass
    ``kafka.bootstrap.servers`` and ``topic`` in ``options``); any other format writes
    the rows as files under ``sink``.
    """
    if fmt == "kafka":
        kafka_records(payloads).write.format("kafka").options(**options).save()
    else:
        payloads.write.mode("overwrite").format(fmt).options(**options).save(sink)


def append_run_count(
    spark: SparkSession, path: str, procedure_type: str, modified_field: str, count: int, mode: str = "append"
) -> DataFrame:
    """Add one row to the run-history table and return that row."""
    row = spark.createDataFrame(
        [(procedure_type, modified_field, int(count), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        RUN_HISTORY,
    )
    row.write.mode(mode).parquet(path)
    return row
