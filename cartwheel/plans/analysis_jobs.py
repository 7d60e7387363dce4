"""Purchase analysis jobs over the enriched order shards.

Each job loads ``enriched_orders`` and ``label_names`` from the folder and
derives its result from the basket histogram (category associations) or the
item histogram (payments, refunds, seasons); see the operators for the plans.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import baskets as B
from cartwheel.operators import demand as D
from cartwheel.operators import items as I
from cartwheel.operators.labels import CATEGORY, PAYMENT, REFUND, Labels
from cartwheel.operators import models as M
from cartwheel.operators import pairs as P
from cartwheel.operators.shaping import association_report, percent, to_matrix
from cartwheel.plans import inputs
from cartwheel.session import ensure_checkpoint_dir, fresh_dir
from cartwheel.sources.files import write_csv

log = logging.getLogger("cartwheel.jobs")

CATEGORY_RULES = (0.02, 0.5)
PAYMENT_RULES = (0.01, 0.6)
REFUND_RULES = (0.005, 0.4)

RULE_SCHEMAS = {
    "category": "Antecedent string, Consequent string, Support double, Confidence double",
    "payment": "Payment string, Category string, Support double, Confidence double",
    "refund": "Status string, Category string, Support double, Confidence double",
}


def _load(spark: SparkSession, folder: str) -> tuple[DataFrame, Labels]:
    return inputs.orders(spark, folder), Labels(inputs.label_names(spark, folder))


def _baskets(spark: SparkSession, folder: str) -> tuple[DataFrame, Labels]:
    orders, names = _load(spark, folder)
    return B.basket_histogram(orders, names), names


def _stored_baskets(spark: SparkSession, folder: str) -> tuple[DataFrame, Labels]:
    """The basket histogram, stored (256 rows with eight categories) for jobs that need it more than once."""
    ensure_checkpoint_dir(spark)
    hist, names = _baskets(spark, folder)
    return hist.checkpoint(eager=True), names


def _items(spark: SparkSession, folder: str) -> tuple[DataFrame, Labels, DataFrame]:
    orders, names = _load(spark, folder)
    return I.item_histogram(orders, names), names, orders


def _written_csv(spark: SparkSession, df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write ``df`` as CSV with a header and return what was written."""
    write_csv(df, path)
    return spark.read.schema(schema).option("header", True).csv(path)


# --- category associations -------------------------------------------------


def order_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's distinct English major categories."""
    orders, names = _load(spark, folder)
    return B.order_baskets(orders, names)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose basket holds each category."""
    hist, _ = _baskets(spark, folder)
    return B.category_counts(hist)


def category_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders holding each ordered pair of categories, self-pairs included."""
    hist, _ = _baskets(spark, folder)
    return B.category_pair_counts(hist)


def _category_metrics(spark: SparkSession, folder: str) -> tuple[DataFrame, Labels]:
    hist, names = _stored_baskets(spark, folder)
    return B.category_metrics(hist, names), names


def category_support(spark: SparkSession, folder: str) -> DataFrame:
    """Support of every ordered category pair, all 64 present."""
    metrics, _ = _category_metrics(spark, folder)
    return metrics.select("antecedent", "consequent", "support")


def category_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Confidence of every ordered category pair, all 64 present."""
    metrics, _ = _category_metrics(spark, folder)
    return metrics.select("antecedent", "consequent", "confidence")


def category_rules(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Category rules at minimum support 0.02 and confidence 0.5, written as CSV."""
    metrics, _ = _category_metrics(spark, folder)
    rules = B.category_rules(metrics, *CATEGORY_RULES)
    return _written_csv(spark, rules, output or fresh_dir(spark, "category_rules"), RULE_SCHEMAS["category"])


def focus_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Support and confidence from Electronics to each other category."""
    metrics, _ = _category_metrics(spark, folder)
    return B.focus_associations(metrics, "Electronics").drop("orders_with_both")


def category_support_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """8 x 8 category support table."""
    metrics, names = _category_metrics(spark, folder)
    return to_matrix(metrics, "antecedent", "consequent", "support", names.names(CATEGORY))


def category_confidence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """8 x 8 category confidence table."""
    metrics, names = _category_metrics(spark, folder)
    return to_matrix(metrics, "antecedent", "consequent", "confidence", names.names(CATEGORY))


def frequent_category_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Category sets of any size held by at least 2% of orders."""
    hist, _ = _stored_baskets(spark, folder)
    return B.frequent_itemsets(hist, 0.02)


def multi_category_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules from a category set to one further category, support 0.02, confidence 0.5."""
    hist, _ = _stored_baskets(spark, folder)
    return B.multi_category_rules(B.frequent_itemsets(hist, 0.02), 0.5)


# --- payments, refunds, seasons ---------------------------------------------


def order_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per purchased item with English labels and quarter."""
    orders, names = _load(spark, folder)
    return I.order_items(orders, names)


def payment_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Items per payment and category, with each payment's total."""
    hist, _, _ = _items(spark, folder)
    return I.payment_category_counts(hist)


def _payment_metrics(spark: SparkSession, folder: str) -> tuple[DataFrame, Labels]:
    hist, names, orders = _items(spark, folder)
    return I.payment_metrics(hist, names, I.order_count(orders)), names


def payment_support(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-to-category support (items over orders), all 56 pairs."""
    metrics, _ = _payment_metrics(spark, folder)
    return metrics.select("payment", "category", "support")


def payment_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-to-category confidence, all 56 pairs."""
    metrics, _ = _payment_metrics(spark, folder)
    return metrics.select("payment", "category", "confidence")


def payment_rules(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Payment rules at minimum support 0.01 and confidence 0.6, written as CSV."""
    metrics, _ = _payment_metrics(spark, folder)
    rules = I.attribute_rules(metrics, "payment", "Payment", *PAYMENT_RULES)
    return _written_csv(spark, rules, output or fresh_dir(spark, "payment_rules"), RULE_SCHEMAS["payment"])


def payment_support_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """7 x 8 payment support table."""
    metrics, names = _payment_metrics(spark, folder)
    return to_matrix(metrics, "payment", "category", "support", names.names(CATEGORY))


def payment_confidence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """7 x 8 payment confidence table."""
    metrics, names = _payment_metrics(spark, folder)
    return to_matrix(metrics, "payment", "category", "confidence", names.names(CATEGORY))


def refund_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Items per refund state and category, with each state's total."""
    hist, _, _ = _items(spark, folder)
    return I.refund_category_counts(hist)


def _refund_metrics(spark: SparkSession, folder: str) -> tuple[DataFrame, Labels]:
    hist, names, orders = _items(spark, folder)
    return I.refund_metrics(hist, names, I.order_count(orders)), names


def refund_support(spark: SparkSession, folder: str) -> DataFrame:
    """Refund-state-to-category support (items over all orders), all 16 pairs."""
    metrics, _ = _refund_metrics(spark, folder)
    return metrics.select("status", "category", "support")


def refund_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Refund-state-to-category confidence, all 16 pairs."""
    metrics, _ = _refund_metrics(spark, folder)
    return metrics.select("status", "category", "confidence")


def refund_rules(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Refund rules at minimum support 0.005 and confidence 0.4, written as CSV."""
    metrics, _ = _refund_metrics(spark, folder)
    rules = I.attribute_rules(metrics, "status", "Status", *REFUND_RULES)
    return _written_csv(spark, rules, output or fresh_dir(spark, "refund_rules"), RULE_SCHEMAS["refund"])


def refund_support_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """2 x 8 refund support table."""
    metrics, names = _refund_metrics(spark, folder)
    return to_matrix(metrics, "status", "category", "support", names.names(CATEGORY))


def refund_confidence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """2 x 8 refund confidence table."""
    metrics, names = _refund_metrics(spark, folder)
    return to_matrix(metrics, "status", "category", "confidence", names.names(CATEGORY))


def category_association_report(spark: SparkSession, folder: str) -> DataFrame:
    """The published category table: from Electronics to each other category, Chinese labels, percentages."""
    metrics, names = _category_metrics(spark, folder)
    focus = metrics.filter((F.col("antecedent") == "Electronics") & (F.col("consequent") != "Electronics"))
    named = focus.select(
        "*",
        names.to_label(F.col("antecedent"), CATEGORY).alias("主商品类别"),
        names.to_label(F.col("consequent"), CATEGORY).alias("关联商品类别"),
    )
    return named.orderBy(F.desc("support"), "关联商品类别").select(
        "主商品类别",
        "关联商品类别",
        percent(F.col("support"), 2).alias("支持度(%)"),
        percent(F.col("confidence"), 0).alias("置信度(%)"),
    )


def payment_association_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-category associations with Chinese labels and percentages."""
    metrics, names = _payment_metrics(spark, folder)
    return association_report(metrics, names, "payment", PAYMENT, "支付方式")


def refund_association_report(spark: SparkSession, folder: str) -> DataFrame:
    """Refund-category associations with Chinese labels and percentages."""
    metrics, names = _refund_metrics(spark, folder)
    return association_report(metrics, names, "status", REFUND, "退款类型")


def high_value_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Items priced above 5000 per payment method."""
    hist, _, _ = _items(spark, folder)
    return I.high_value_payments(hist)


def preferred_payment(spark: SparkSession, folder: str) -> DataFrame:
    """The payment method most used for items priced above 5000."""
    hist, _, _ = _items(spark, folder)
    return I.preferred_payment(I.high_value_payments(hist))


def quarterly_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Items per quarter and category, years pooled, all 32 cells."""
    hist, names, _ = _items(spark, folder)
    return I.quarterly_category_counts(hist, names)


def quarter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Items per quarter of the year."""
    hist, _, _ = _items(spark, folder)
    return I.quarter_totals(hist)


def top_products_by_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best-selling products by purchased items."""
    return I.top_products(inputs.orders(spark, folder), 20)


def approx_item_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile item price per category."""
    orders, names = _load(spark, folder)
    return I.item_price_quantiles(orders, names)


def refund_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality of a logistic refund-propensity model."""
    orders, names = _load(spark, folder)
    return M.refund_propensity(orders, names)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most often bought with each product."""
    return P.bought_together(inputs.orders(spark, folder), 10)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Items of every product to expect next quarter, and the same forecast for the latest one."""
    return D.demand_forecast(inputs.orders(spark, folder))


# --- the whole analysis ------------------------------------------------------


def purchase_analysis(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All rule families, the preferred payment, seasonal counts and six matrices.

    The orders are scanned once into two small histograms, which are
    checkpointed; every output is then derived from them.  Rule tables,
    quarterly counts and matrices are written as CSV below ``output``.
    """
    output = output or fresh_dir(spark, "purchase_analysis")
    orders, names = _load(spark, folder)
    baskets, items = I.order_histograms(orders, names)
    n = B.order_total(baskets)
    categories = names.names(CATEGORY)

    cat = B.category_metrics(baskets, names)
    pay = I.payment_metrics(items, names, n)
    ref = I.refund_metrics(items, names, n)
    rule_tables = {
        "category": B.category_rules(cat, *CATEGORY_RULES),
        "payment": I.attribute_rules(pay, "payment", "Payment", *PAYMENT_RULES),
        "refund": I.attribute_rules(ref, "status", "Status", *REFUND_RULES),
    }
    written = {
        family: _written_csv(spark, table, f"{output}/{family}_rules", RULE_SCHEMAS[family])
        for family, table in rule_tables.items()
    }
    write_csv(I.quarterly_category_counts(items, names), f"{output}/quarterly_category_counts")
    for family, metrics, row in (("category", cat, "antecedent"), ("payment", pay, "payment"), ("refund", ref, "status")):
        col = "consequent" if family == "category" else "category"
        for value in ("support", "confidence"):
            write_csv(to_matrix(metrics, row, col, value, categories), f"{output}/{family}_{value}_matrix")
    best = I.preferred_payment(I.high_value_payments(items)).first()
    if best is None:
        log.info("no item priced above %s", I.HIGH_VALUE)
    else:
        log.info("preferred payment for high-value items: %s (%d items)", best["payment"], best["items"])
    out = None
    for family, table in written.items():
        cols = table.columns
        part = table.select(
            F.lit(family).alias("family"),
            F.col(cols[0]).alias("antecedent"),
            F.col(cols[1]).alias("consequent"),
            F.col(cols[2]).alias("support"),
            F.col(cols[3]).alias("confidence"),
        )
        out = part if out is None else out.unionByName(part)
    return out
