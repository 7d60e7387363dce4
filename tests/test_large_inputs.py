"""The paths taken when a dimension is too large to broadcast or to inline give the same results."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from compare import spark_rows
from cartwheel.operators import catalog as K
from cartwheel.operators import enrichment as E
from cartwheel.plans import inputs


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_orders_with_a_shuffled_product_lookup(spark, odd):
    records = inputs.records(spark, odd)
    index = inputs.product_index(spark, odd)
    expected = spark_rows(E.build_orders(records, index))
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        matched = E.matched_items(E.parse_purchases(records), index, ["id"], max_broadcast=1)
        assert "BroadcastHashJoin" not in plan(matched) and "SortMergeJoin" in plan(matched)
        assert spark_rows(E.build_orders(records, index, max_broadcast=1)) == expected
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_catalog_classified_by_join(spark, odd):
    entries = inputs.catalog_entries(spark, odd)
    taxonomy = inputs.category_map(spark, odd)
    inline = K.classify_catalog(entries, taxonomy)
    joined = K.classify_catalog(entries, taxonomy, max_map_entries=1)
    assert spark_rows(inline.select(*sorted(inline.columns))) == spark_rows(joined.select(*sorted(joined.columns)))
