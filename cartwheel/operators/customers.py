"""What single customers buy, how often, and what they come back for.

Input are purchased items, one row each, with their order (``_row``), customer
(``id``), ``payment_status``, ``purchase_date``, ``price`` and ``major_category``.
A customer may hold a large share of all rows (a guest account, say), so everything
is counted in steps that are combined before each shuffle; no step gathers the
orders or items of one customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import plain_day, strict_day
from cartwheel.functions.rules import rule_age_range, rule_negative_income, rule_phone_letters
from cartwheel.operators.labels import CATEGORY, Labels
from cartwheel.operators.shaping import densify, ratio

#: Payment statuses of orders that were refunded in full or in part.
REFUNDED = ("已退款", "部分退款")


def customer_value(items: DataFrame) -> DataFrame:
    """One row per customer: orders, items, spend, refunds, first and last purchase, favourite category.

    Null prices add nothing to ``spend``, and purchase dates that do not read as
    ``yyyy-M-d`` are passed over.  Of categories bought equally often the first by
    code point is the favourite.
    """
    per_category = items.groupBy("id", "major_category").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("spend"))
    bought = per_category.groupBy("id").agg(
        F.sum("items").alias("items"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
        F.min(F.struct(-F.col("items"), "major_category")).getField("major_category").alias("top_category"),
    )
    orders = items.select("_row", "id", "payment_status", "purchase_date").distinct()
    day = plain_day(F.col("purchase_date"))
    ordered = orders.groupBy("id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("payment_status").isin(*REFUNDED)).alias("refunded_orders"),
        F.min(day).alias("first_purchase"),
        F.max(day).alias("last_purchase"),
    )
    return ordered.join(bought, "id").select(
        "id", "orders", "items", "spend", "refunded_orders", "first_purchase", "last_purchase", "top_category"
    )


def category_sequences(items: DataFrame, labels: Labels) -> DataFrame:
    """For every ordered pair of categories, how many customers buy the second on a later day than the first.

    Columns: ``first_category, later_category, customers, support, confidence``, all
    pairs present.  A customer follows a pair exactly when the first day of the one
    category lies before the last day of the other, so two days per customer and
    category are all that is kept.
    """
    category, day = labels.translate(F.col("major_category"), CATEGORY), strict_day(F.col("purchase_date"))
    spans = items.groupBy("id", category.alias("category")).agg(F.min(day).alias("first"), F.max(day).alias("last"))
    held = spans.groupBy("id").agg(F.collect_list(F.struct("category", "first", "last")).alias("held"))  # one entry a category
    pairs = held.select(F.posexplode("held").alias("i", "a"), "held").select("i", "a", F.posexplode("held").alias("j", "b"))
    # The pair of a category with itself exists for every customer who holds it, and the pair (0, 0) once for every customer.
    counts = pairs.groupBy(F.col("a.category").alias("first_category"), F.col("b.category").alias("later_category")).agg(
        F.count_if(F.col("a.first") < F.col("b.last")).alias("customers"),
        F.count_if(F.col("a.category") == F.col("b.category")).alias("holders"),
        F.count_if((F.col("i") == 0) & (F.col("j") == 0)).alias("buyers"),
    )
    grid = labels.grid(CATEGORY, CATEGORY, "first_category", "later_category")
    dense = densify(counts, grid, ["first_category", "later_category"], {"customers": 0, "holders": 0, "buyers": 0})
    holders = F.sum("holders").over(Window.partitionBy("first_category"))
    return dense.select(
        "first_category",
        "later_category",
        "customers",
        ratio(F.col("customers"), F.sum("buyers").over(Window.partitionBy())).alias("support"),
        ratio(F.col("customers"), holders).alias("confidence"),
    )


def recommendations(items: DataFrame, related: DataFrame, k: int = 10) -> DataFrame:
    """For every customer the ``k`` products closest to what the customer owns: ``id, rank, product_id, score``.

    ``related`` is what :func:`cartwheel.operators.pairs.related_products` returns.  The
    score of a product is the sum of its closeness to each owned product that lists it;
    ties go to the smaller id, owned products are never offered, and customers without
    candidates have no row.  Owned products travel with the candidates and meet them in
    one aggregation.  All rows move once, to the task of their customer, which sums and
    ranks them; they are at most ``related``'s entries for one customer, and are never
    gathered in one value.
    """
    owned = items.select("id", "product_id").distinct()
    own = F.array(F.struct("product_id", F.lit(None).cast("double").alias("closeness")))
    every = F.concat(own, F.coalesce("related", F.slice(own, 1, 0)))
    offers = owned.join(related, "product_id", "left").select("id", F.inline(every)).repartition("id")
    scored = offers.groupBy("id", "product_id").agg(
        F.round(F.sum("closeness"), 9).alias("score"), F.bool_or(F.col("closeness").isNull()).alias("owned")
    )
    order = Window.partitionBy("id").orderBy(F.desc("score"), "product_id")
    ranked = scored.where("not owned").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("id", "rank", "product_id", "score")


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Of the customers of each first-purchase month, how many buy again in every later month.

    ``orders`` has ``id`` and ``purchase_date``, one or more rows an order; dates that
    do not read are passed over.  Columns: ``cohort`` (first day of the month),
    ``months_later, customers, active, retention``, with a row for every month up to
    the latest one of all.
    """
    month = F.trunc(plain_day(F.col("purchase_date")), "month")
    months = orders.select("id", month.alias("month")).where("month is not null").distinct()
    # A customer has at most one entry a month, however many orders.
    active = months.groupBy("id").agg(F.collect_list("month").alias("months")).select(
        F.array_min("months").alias("cohort"), F.explode("months").alias("month")
    )
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    counts = active.groupBy("cohort", later).agg(F.count(F.lit(1)).alias("active"))
    cohorts = counts.where("months_later = 0").select("cohort", F.col("active").alias("customers"))
    latest = F.max(F.add_months("cohort", F.col("months_later"))).alias("latest")
    span = F.sequence(F.lit(0), F.months_between(counts.agg(latest).scalar(), "cohort").cast("int"))
    rows = cohorts.select("cohort", F.explode(span).alias("months_later"), "customers").join(counts, ["cohort", "months_later"], "left")
    active = F.coalesce("active", F.lit(0))
    return rows.select("cohort", "months_later", "customers", active.alias("active"), (active / F.col("customers")).alias("retention"))


def customer_profiles(records: DataFrame) -> DataFrame:
    """One row per customer, each value the latest usable one among all of the customer's records.

    Not usable are nulls, NaN, blank text and values that break the rules for ages,
    incomes and phone numbers.  Records without a readable ``last_login`` count as the
    oldest; of equally late values the smallest is taken.  ``records`` counts the
    customer's distinct records.
    """
    text = lambda c: F.regexp_replace(c, r"^\s+|\s+$", "")
    values = {
        "age": F.when(~rule_age_range(), F.col("age")),
        "income": F.when(~F.isnan("income") & ~rule_negative_income(), F.col("income")),
        "gender": F.upper(text("gender")),
        "phone_number": F.when(~rule_phone_letters(), text("phone_number")),
        "country": F.upper(text("country")),
        "is_active": F.col("is_active"),
        "credit_score": F.col("credit_score"),
    }
    instant = F.col("last_login").try_cast("timestamp")
    # The smallest of (age of the record, value) is the latest value; records of unknown age come last.
    age = F.coalesce(-F.unix_micros(instant), F.lit((1 << 63) - 1))
    usable = lambda c, v: v.isNotNull() & (v != "") if c in ("gender", "phone_number", "country") else v.isNotNull()
    latest = [F.min(F.when(usable(c, v), F.struct(age.alias("age"), v.alias("value"))))["value"].alias(c) for c, v in values.items()]
    distinct = records.where("id is not null").dropDuplicates()
    return distinct.groupBy("id").agg(*latest, F.max(instant).alias("last_login"), F.count(F.lit(1)).alias("records"))
