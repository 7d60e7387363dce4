"""How many items of every product to expect in the next quarter.

Most products sell a few items a quarter, so what one sold a year earlier is mostly
chance, while the season of the whole shop is well known. A forecast therefore
blends two figures: the product's own items of the same quarter a year earlier, and
its share of the latest four quarters times all items of that quarter a year earlier.
The weight of the two is the one that would have done best on the quarter before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import strict_day
from cartwheel.session import ensure_checkpoint_dir

YEAR = 4
#: Weights of a product's own items a year earlier that are tried.
WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def quarterly_sales(orders: DataFrame) -> tuple[DataFrame, int | None]:
    """Items of every product in the latest six quarters, and the number of the latest one.

    Columns: ``product_id`` and ``ago_0`` (the latest quarter of any order) to ``ago_5``.
    Quarters are numbered year * 4 + quarter - 1; without orders the number is None.
    """
    day = strict_day(F.col("purchase_date"))
    number = F.year(day) * YEAR + F.quarter(day) - 1
    sales = orders.select(number.alias("quarter"), F.explode("items").alias("item"))
    latest = orders.agg(F.max(number)).first()[0]
    sold = [F.count_if(F.col("quarter") == F.lit(latest) - ago).alias(f"ago_{ago}") for ago in range(YEAR + 2)]
    return sales.groupBy(F.col("item.id").alias("product_id")).agg(*sold), latest


def expected(totals: list[int], ago: int, weight: float) -> Column:
    """Items of a product to expect ``ago`` quarters before the latest, from earlier quarters alone.

    ``ago`` is -1 for the next quarter. If nothing was sold a year before, an average
    quarter of that year stands in for the season.
    """
    year = range(ago + 1, ago + 1 + YEAR)
    sold = sum(totals[i] for i in year)
    season = totals[ago + YEAR] or sold / YEAR
    smooth = sum((F.col(f"ago_{i}") for i in year), F.lit(0)) * F.lit(season / sold if sold else 0.0)
    own = F.col(f"ago_{ago + YEAR}") if totals[ago + YEAR] else smooth
    return own * F.lit(weight) + smooth * F.lit(1 - weight)


def demand_forecast(orders: DataFrame) -> DataFrame:
    """Two rows per product: the latest quarter, to test the forecast, and the next one.

    Columns: ``product_id, quarter`` (first day), ``items`` (null for the next quarter)
    and ``forecast``. The orders are read for one row per product, which is stored;
    only totals over all products reach the driver. Empty orders give no rows.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    sales, latest = quarterly_sales(orders)
    if latest is None:
        return orders.sparkSession.createDataFrame([], "product_id bigint, quarter date, items bigint, forecast double")
    sales = sales.checkpoint(eager=True)
    span = range(YEAR + 2)
    totals = [n or 0 for n in sales.agg(*(F.sum(f"ago_{i}") for i in span)).first()]

    def forecast(ago: int) -> Column:
        return expected(totals, ago, best[ago + 1])

    # The weight for each quarter is chosen on the quarter before it, whose own forecast looks back a year more.
    tried = [(ago, w) for ago in (0, 1) for w in WEIGHTS]
    errors = sales.agg(*(F.sum(F.abs(expected(totals, ago, w) - F.col(f"ago_{ago}"))) for ago, w in tried)).first()
    best = {ago: min((e or 0.0, w) for (a, w), e in zip(tried, errors) if a == ago)[1] for ago in (0, 1)}

    def row(ago: int, items: Column) -> Column:
        year, quarter = divmod(latest - ago, YEAR)
        first = F.make_date(F.lit(year), F.lit(3 * quarter + 1), F.lit(1))
        return F.struct(first.alias("quarter"), items.cast("long").alias("items"), forecast(ago).cast("double").alias("forecast"))

    return sales.select("product_id", F.inline(F.array(row(0, F.col("ago_0")), row(-1, F.lit(None)))))
