"""Item-level analytics: payments, refunds, seasonality, high-value items, best sellers.

Payment, refund state and quarter are read once per order and the category
once per item, inside the row; a single aggregation then builds the item
histogram (payment x refund state x quarter x category x high-value flag, a
few thousand cells at most), from which every result derives.  Payment and
refund support divide an *item* count by the number of *orders*, so support
can exceed 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import strict_day, strict_quarter
from cartwheel.operators.baskets import basket
from cartwheel.operators.labels import CATEGORY, PAYMENT, REFUND, Labels
from cartwheel.operators.shaping import densify, ratio
from cartwheel.session import ensure_checkpoint_dir

HIGH_VALUE = 5000.0

# What an order adds to the histograms: its basket as a whole, and each item.
ENTRIES = "array<struct<whole: boolean, basket: array<string>, category: string, high_value: boolean>>"


def order_items(orders: DataFrame, labels: Labels) -> DataFrame:
    """One row per purchased item with English category, payment, refund state and quarter.

    Unknown major or payment labels, and purchase dates that do not read as
    ``yyyy-M-d``, stop the job naming the value.  Statuses that are not refund
    states give a null ``refund_status``.
    """
    per_order = orders.select(
        "shard",
        labels.translate(F.col("payment_method"), PAYMENT).alias("payment"),
        labels.translate(F.col("payment_status"), REFUND, strict=False).alias("refund_status"),
        strict_quarter(F.col("purchase_date")).alias("quarter"),
        F.explode("items").alias("item"),
    )
    return per_order.select(
        "shard",
        labels.translate(F.col("item.major_category"), CATEGORY).alias("category"),
        F.col("item.price").alias("price"),
        "payment",
        "refund_status",
        "quarter",
    )


def item_histogram(orders: DataFrame, labels: Labels, threshold: float = HIGH_VALUE) -> DataFrame:
    """Items per payment, refund state, quarter, category and high-value flag.

    Columns: ``payment, refund_status, quarter, category, high_value, items``.
    ``high_value`` marks items priced strictly above ``threshold``.
    """
    per_order = orders.select(
        labels.translate(F.col("payment_method"), PAYMENT).alias("payment"),
        labels.translate(F.col("payment_status"), REFUND, strict=False).alias("refund_status"),
        strict_quarter(F.col("purchase_date")).alias("quarter"),
        F.explode("items").alias("item"),
    )
    return per_order.groupBy(
        "payment",
        "refund_status",
        "quarter",
        labels.translate(F.col("item.major_category"), CATEGORY).alias("category"),
        (F.col("item.price") > F.lit(threshold)).alias("high_value"),
    ).agg(F.count(F.lit(1)).alias("items"))


def order_histograms(orders: DataFrame, labels: Labels, threshold: float = HIGH_VALUE) -> tuple[DataFrame, DataFrame]:
    """The basket histogram and the item histogram from one read of the orders.

    Each order gives one row for its basket and one for each of its items, counted in
    a single aggregation; the few thousand counts are stored, and both are taken from them.
    """
    ensure_checkpoint_dir(orders.sparkSession)

    def entry(whole, content, category, high_value):
        return F.struct(
            F.lit(whole).alias("whole"), content.alias("basket"), category.alias("category"), high_value.alias("high_value")
        )

    none = F.lit(None)
    order = entry(True, basket(labels), none.cast("string"), none.cast("boolean"))
    items = F.transform(
        "items",
        lambda x: entry(False, none.cast("array<string>"), labels.translate(x["major_category"], CATEGORY), x["price"] > threshold),
    )
    rows = orders.select(
        labels.translate(F.col("payment_method"), PAYMENT).alias("payment"),
        labels.translate(F.col("payment_status"), REFUND, strict=False).alias("refund_status"),
        strict_quarter(F.col("purchase_date")).alias("quarter"),
        F.inline(F.concat(F.array(order), F.coalesce(items, F.array().cast(ENTRIES)))),
    )
    of_items = ["payment", "refund_status", "quarter"]
    keys = [F.when(~F.col("whole"), F.col(c)).alias(c) for c in of_items] + ["whole", "basket", "category", "high_value"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    return (
        counts.where("whole").select("basket", F.col("n").alias("orders")),
        counts.where("not whole").select(*of_items, "category", "high_value", F.col("n").alias("items")),
    )


def histogram_of_items(
    items: DataFrame, labels: Labels, threshold: float = HIGH_VALUE, fields: tuple[str, ...] | None = None
) -> DataFrame:
    """:func:`item_histogram` over item rows carrying their order's payment, status and date.

    With ``fields`` only these columns are built, so that an unreadable value
    elsewhere does not stop a job that has no use for it.
    """
    columns = {
        "payment": labels.translate(F.col("payment_method"), PAYMENT),
        "refund_status": labels.translate(F.col("payment_status"), REFUND, strict=False),
        "quarter": strict_quarter(F.col("purchase_date")),
        "category": labels.translate(F.col("major_category"), CATEGORY),
        "high_value": F.col("price") > F.lit(threshold),
    }
    return items.groupBy(*(columns[name].alias(name) for name in fields or columns)).agg(F.count(F.lit(1)).alias("items"))


def order_count(orders: DataFrame) -> Column:
    """N, the number of order rows, as a scalar subquery."""
    return orders.agg(F.count(F.lit(1))).scalar()


def _attribute_counts(hist: DataFrame, attribute: str, total: str) -> DataFrame:
    counts = hist.groupBy(attribute, "category").agg(F.sum("items").cast("long").alias("items"))
    return counts.withColumn(total, F.sum("items").over(Window.partitionBy(attribute)).cast("long"))


def payment_category_counts(hist: DataFrame) -> DataFrame:
    """Items per (payment, category) with each payment's item total."""
    return _attribute_counts(hist, "payment", "payment_items")


def refund_category_counts(hist: DataFrame) -> DataFrame:
    """Items per (refund state, category) with each state's item total; other statuses skipped."""
    refunds = hist.filter(F.col("refund_status").isNotNull()).withColumnRenamed("refund_status", "status")
    return _attribute_counts(refunds, "status", "status_items")


def attribute_metrics(counts: DataFrame, labels: Labels, attribute: str, kind: str, total: str, n: Column) -> DataFrame:
    """Dense attribute-to-category table: ``attribute, category, items, support, confidence``.

    Support is ``items / N`` (orders); confidence is the category's share of
    the attribute's items, 0 when the attribute has none.
    """
    full = labels.grid(kind, CATEGORY, attribute, "category")
    dense = densify(counts, full, [attribute, "category"], {"items": 0, total: 0})
    totals = F.max(total).over(Window.partitionBy(attribute))
    return dense.select(
        attribute,
        "category",
        "items",
        ratio(F.col("items"), n).alias("support"),
        ratio(F.col("items"), totals).alias("confidence"),
    )


def payment_metrics(hist: DataFrame, labels: Labels, n: Column) -> DataFrame:
    return attribute_metrics(payment_category_counts(hist), labels, "payment", PAYMENT, "payment_items", n)


def refund_metrics(hist: DataFrame, labels: Labels, n: Column) -> DataFrame:
    return attribute_metrics(refund_category_counts(hist), labels, "status", REFUND, "status_items", n)


def attribute_rules(metrics: DataFrame, attribute: str, name: str, min_support: float, min_confidence: float) -> DataFrame:
    """Attribute-to-category rules reaching both minimums (inclusive, unrounded)."""
    rules = metrics.filter((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))
    return rules.select(
        F.col(attribute).alias(name),
        F.col("category").alias("Category"),
        F.col("support").alias("Support"),
        F.col("confidence").alias("Confidence"),
    ).orderBy(name, "Category")


def high_value_payments(hist: DataFrame) -> DataFrame:
    """High-value items per payment method; payments without any are absent."""
    return hist.filter(F.col("high_value")).groupBy("payment").agg(F.sum("items").cast("long").alias("items"))


def preferred_payment(high_value: DataFrame) -> DataFrame:
    """The payment with most high-value items; ties go to the name first in code-point order."""
    return high_value.orderBy(F.desc("items"), F.asc("payment")).limit(1)


def quarterly_category_counts(hist: DataFrame, labels: Labels) -> DataFrame:
    """Items per quarter (years pooled) and category, all quarter x category cells present."""
    counts = hist.groupBy(F.col("quarter").alias("Quarter"), F.col("category").alias("Category")).agg(
        F.sum("items").cast("long").alias("Count")
    )
    cells = labels.spark.createDataFrame(
        [(q, c) for q in range(1, 5) for c in labels.names(CATEGORY)], "Quarter int, Category string"
    )
    return densify(counts, cells, ["Quarter", "Category"], {"Count": 0}).select("Quarter", "Category", "Count")


def quarter_totals(hist: DataFrame) -> DataFrame:
    """Items per quarter of the year, all categories and years together."""
    return hist.groupBy(F.col("quarter")).agg(F.sum("items").cast("long").alias("items"))


def category_item_counts(items: Column, labels: Labels) -> Column:
    """Per order: array of ``struct<category, n>``, items per English category of the order."""
    majors = F.array_distinct(F.transform(items, lambda x: x["major_category"]))
    return F.transform(
        majors,
        lambda m: F.struct(
            labels.translate(m, CATEGORY).alias("category"),
            F.size(F.filter(items, lambda x: x["major_category"] == m)).alias("n"),
        ),
    )


def daily_category_counts(orders: DataFrame, labels: Labels) -> DataFrame:
    """Items and orders per purchase day and English category."""
    per_order = orders.select(
        strict_day(F.col("purchase_date")).alias("day"),
        F.inline(category_item_counts(F.col("items"), labels)),
    )
    return per_order.groupBy("day", "category").agg(
        F.sum("n").cast("long").alias("items"), F.count(F.lit(1)).alias("orders")
    )


def top_products(orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with most purchased items; ties by product id ascending.

    ``orders`` counts order rows holding the product at least once: an item
    counts there only at the first position of its id in the order.  The
    ranking keeps ``k`` rows per partition before merging (a top-k, not a
    full sort).
    """
    items = orders.select(
        F.posexplode("items").alias("pos", "item"), F.transform("items", lambda x: x["id"]).alias("ids")
    ).select(
        F.col("item.id").alias("product_id"),
        F.col("item.category").alias("category"),
        (F.array_position("ids", F.col("item.id")) == F.col("pos") + 1).alias("first"),
    )
    per_product = items.groupBy("product_id").agg(
        F.min("category").alias("category"),
        F.count(F.lit(1)).alias("items"),
        F.count_if("first").alias("orders"),
    )
    top = per_product.orderBy(F.desc("items"), F.asc("product_id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("items"), F.asc("product_id"))).alias("rank"),
        "product_id",
        "category",
        "items",
        "orders",
    )


def item_price_quantiles(orders: DataFrame, labels: Labels, accuracy: int = 10_000) -> DataFrame:
    """Exact item count and approximate median and 90th percentile price per category.

    ``accuracy`` bounds the rank error of each quantile by ``n / accuracy``.
    """
    items = orders.select(F.explode("items").alias("item")).select(
        labels.translate(F.col("item.major_category"), CATEGORY).alias("category"), F.col("item.price").alias("price")
    )
    stats = items.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"),
    )
    return stats.select("category", "items", F.col("q")[0].alias("median_price"), F.col("q")[1].alias("p90_price"))
