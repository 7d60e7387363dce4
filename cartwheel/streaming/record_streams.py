"""Cleaning and enriching customer records as they arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cartwheel.functions.rules import default_rules
from cartwheel.operators import cleaning as C
from cartwheel.operators import enrichment as E
from cartwheel.plans import inputs
from cartwheel.session import fresh_dir, numbered, spread
from cartwheel.sources.files import ORDER_SCHEMA, read_stream
from cartwheel.streaming.order_streams import run


def records_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The customer record files of ``folder`` as a stream, in file order."""
    path = f"{folder.rstrip('/')}/user_records.parquet"
    return read_stream(spark, path, spark.read.parquet(path).schema, files_per_batch)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all columns of a row; equal rows, and only these, have equal digests.

    Numbers count as equal when Spark groups them together: 0.0 and -0.0 do.
    """
    value = lambda f: F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
    return F.unhex(F.sha2(F.to_json(F.struct(*(value(f).cast("string").alias(f.name) for f in df.schema))), 256))


def records_cleaning_stream(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each distinct complete record passing every rule to Parquet, once.

    Streaming deduplication keeps a SHA-256 of every surviving row as state, so a
    row equal to any earlier one is never emitted again, however long the rows
    are.  The file sink's commit log makes each row land exactly once across
    restarts.
    """
    output = output or fresh_dir(spark, "records_cleaning_stream")
    checkpoint = checkpoint or f"{output}_progress"
    stream = records_stream(spark, folder, files_per_batch)
    # Incomplete rows go before the exchange. It hashes by the digest, as deduplication
    # needs it, and so spreads the JSON parsing over every task as well.
    complete = C.drop_missing(stream).withColumn("_digest", row_digest(stream))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parsed = C.extract_json_fields(complete.repartition(partitions, "_digest"))
    deduped = C.drop_violations(parsed, default_rules()).dropDuplicates(["_digest"]).drop("_digest")
    query = (
        deduped.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output)


def enrichment_stream(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich arriving records into orders; quarantine rejects with their reason.

    Each micro-batch is parsed once (kept only while the batch is written),
    then writes its orders and rejects to folders named by batch id,
    replacing them if the batch is replayed after a failure, so every record
    contributes exactly once.  The product lookup is prepared once
    and reused by every batch.
    """
    output = output or fresh_dir(spark, "enrichment_stream")
    checkpoint = checkpoint or f"{output}/_progress"
    products = E.lookup(inputs.product_index(spark, folder))

    def publish(batch: DataFrame, batch_id: int) -> None:
        parsed = E.parsed_purchases(spread(numbered(batch))).persist()
        try:
            E.rejects_of(parsed).write.mode("overwrite").parquet(f"{output}/rejects/batch-{batch_id:09d}")
            E.nested_orders(parsed, products).write.mode("overwrite").option("ignoreNullFields", False).json(
                f"{output}/orders/batch-{batch_id:09d}"
            )
        finally:
            parsed.unpersist()

    run(records_stream(spark, folder, files_per_batch), publish, checkpoint, mode="append")
    return spark.read.schema(ORDER_SCHEMA).json(f"{output}/orders/batch-*")


def quarantined(spark: SparkSession, output: str) -> DataFrame:
    """The rejected records an enrichment stream quarantined below ``output``."""
    return spark.read.parquet(f"{output}/rejects/batch-*").select("id", "purchase_history", "reason")
