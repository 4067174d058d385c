"""Gold tables and reports against the reference SQL, plus the laws the star schema keeps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import gold, reports

GOLD_SQL = {
    "dim_customers": gold.DIM_CUSTOMERS_SQL,
    "dim_products": gold.DIM_PRODUCTS_SQL,
    "fact_sales": gold.FACT_SALES_SQL,
}


def test_fact_keeps_every_line_and_total(spark, sf_mid):
    g = gold.Gold(spark, sf_mid)
    silver_sales = g.silver("crm_sales_details")
    fact = g.fact_sales
    assert fact.count() == silver_sales.count()
    assert fact.select(F.sum("sales_amount")).first()[0] == silver_sales.select(F.sum("sls_sales")).first()[0]
    assert g.dim_customers.groupBy("customer_id").count().where("count > 1").count() == 0
    assert g.dim_products.groupBy("product_key").count().where("count > 1").count() == 0
    orphans = fact.where(F.col("customer_id").isNotNull()).join(g.dim_customers, "customer_id", "left_anti")
    assert orphans.count() == 0


def test_dimension_key_sets_equal_dimension_keys(spark, odd_dir):
    from tessera.sources.tables import read_bronze

    g = gold.Gold(spark, odd_dir)
    customer_keys, product_keys = gold.dimension_keys(
        read_bronze(spark, odd_dir, "crm_cust_info"), read_bronze(spark, odd_dir, "crm_prd_info"))
    assert sorted(r[0] for r in customer_keys.collect()) == sorted(r[0] for r in g.dim_customers.select("customer_id").collect())
    assert sorted(r[0] for r in product_keys.collect()) == sorted(r[0] for r in g.dim_products.select("product_key").collect())
