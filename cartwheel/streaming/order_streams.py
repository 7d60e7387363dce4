"""Running order analytics as enriched order shards arrive.

Labels are translated inside each row, and state is kept per category (and
quarter or day): a few dozen to a few thousand keys however many orders
arrive.  No watermark is set: orders that
arrive late still count in their own quarter or day.  Each micro-batch
publishes the complete, translated result by overwriting one folder, which
makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.dates import strict_day, strict_quarter
from cartwheel.operators.baskets import basket
from cartwheel.operators.items import category_item_counts
from cartwheel.operators.labels import CATEGORY, Labels
from cartwheel.operators.shaping import densify
from cartwheel.plans import inputs
from cartwheel.session import fresh_dir
from cartwheel.sources.files import read_stream


def orders_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The enriched order shards of ``folder`` as a stream."""
    path = f"{folder.rstrip('/')}/enriched_orders.parquet"
    return read_stream(spark, path, spark.read.parquet(path).schema, files_per_batch)


def run(aggregated: DataFrame, publish, checkpoint: str, mode: str = "complete") -> None:
    """Run a streaming query over everything that is there when it starts, then stop it."""
    query = (
        aggregated.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _folders(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    output = output or fresh_dir(spark, name)
    return output, checkpoint or f"{output}/_progress"


def category_counts_stream(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running orders per major category; returns the latest published result."""
    output, checkpoint = _folders(spark, "category_counts_stream", output, checkpoint)
    labels = Labels(inputs.label_names(spark, folder))
    counts = (
        orders_stream(spark, folder, files_per_batch)
        .select(F.explode(basket(labels)).alias("category"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/result")

    run(counts, publish, checkpoint)
    return spark.read.parquet(f"{output}/result")


def quarterly_counts_stream(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running items per quarter and category, all 32 cells; late orders included."""
    output, checkpoint = _folders(spark, "quarterly_counts_stream", output, checkpoint)
    labels = Labels(inputs.label_names(spark, folder))
    counts = (
        orders_stream(spark, folder, files_per_batch)
        .select(strict_quarter(F.col("purchase_date")).alias("Quarter"), F.explode("items").alias("item"))
        .groupBy("Quarter", labels.translate(F.col("item.major_category"), CATEGORY).alias("Category"))
        .agg(F.count(F.lit(1)).alias("Count"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        cells = spark.createDataFrame(
            [(q, c) for q in range(1, 5) for c in labels.names(CATEGORY)], "Quarter int, Category string"
        )
        densify(batch, cells, ["Quarter", "Category"], {"Count": 0}).select("Quarter", "Category", "Count").write.mode(
            "overwrite"
        ).parquet(f"{output}/result")

    run(counts, publish, checkpoint)
    return spark.read.parquet(f"{output}/result")


def daily_category_item_counts(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Items and orders per purchase day and category, in event-time daily windows."""
    output, checkpoint = _folders(spark, "daily_category_item_counts", output, checkpoint)
    labels = Labels(inputs.label_names(spark, folder))
    per_order = orders_stream(spark, folder, files_per_batch).select(
        strict_day(F.col("purchase_date")).cast("timestamp_ntz").alias("purchased"),
        F.inline(category_item_counts(F.col("items"), labels)),
    )
    counts = per_order.groupBy(F.window("purchased", "1 day"), "category").agg(
        F.sum("n").cast("long").alias("items"), F.count(F.lit(1)).alias("orders")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.to_date(F.col("window.start")).alias("day"), "category", "items", "orders").write.mode(
            "overwrite"
        ).parquet(f"{output}/result")

    run(counts, publish, checkpoint)
    return spark.read.parquet(f"{output}/result")
