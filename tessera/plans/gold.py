"""Silver to gold: the customer and product dimensions and the sales fact.

Dimensions use natural keys (customer id, product key), so no global row
numbering funnels a dimension through one task. ERP tables are reduced to
one row per id before they are joined, so repeated ids cannot multiply
customers.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_per_key
from tessera.operators.joins import blank_keys
from tessera.functions.text import product_short_key
from tessera.plans.silver import last_product_versions, silver_from_bronze, with_silver_sql
from tessera.sources.tables import read_bronze
from tessera.schemas import UNKNOWN_LABEL
from tessera.settings import DEFAULT_AS_OF, fresh_work_dir
from tessera.sources.store import stored_table, table_path


def one_demographic_per_id(demographics: DataFrame) -> DataFrame:
    """Per ERP id: the latest birth date (NULL last), then the smallest gender."""
    keyed = demographics.where(F.col("cid").isNotNull())
    return latest_per_key(
        keyed, ["cid"], [F.col("bdate").desc_nulls_last(), F.col("gen").asc_nulls_last()]
    ).select("cid", "bdate", "gen")


def one_location_per_id(locations: DataFrame) -> DataFrame:
    """Per ERP id: the smallest country (NULL last)."""
    keyed = locations.where(F.col("cid").isNotNull())
    return keyed.groupBy("cid").agg(F.min("cntry").alias("cntry"))


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per silver customer, enriched with ERP country, birth date and fallback gender."""
    demo = one_demographic_per_id(demographics)
    loc = one_location_per_id(locations)
    c = customers.alias("c")
    joined = (
        c.join(demo.alias("d"), F.col("c.cst_key") == F.col("d.cid"), "left")
        .join(loc.alias("l"), F.col("c.cst_key") == F.col("l.cid"), "left")
    )
    gender = F.when(F.col("c.cst_gndr") != UNKNOWN_LABEL, F.col("c.cst_gndr")).otherwise(
        F.coalesce(F.col("d.gen"), F.lit(UNKNOWN_LABEL))
    )
    return joined.select(
        F.col("c.cst_id").alias("customer_id"),
        F.col("c.cst_key").alias("customer_key"),
        F.col("c.cst_firstname").alias("first_name"),
        F.col("c.cst_lastname").alias("last_name"),
        F.col("l.cntry").alias("country"),
        F.col("c.cst_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("d.bdate").alias("birthdate"),
        F.col("c.cst_create_date").alias("create_date"),
    )


def one_category_per_id(categories: DataFrame) -> DataFrame:
    """Per category id: the smallest (cat, subcat, maintenance), NULLs last."""
    keyed = categories.where(F.col("id").isNotNull())
    order = [F.col(c).asc_nulls_last() for c in ("cat", "subcat", "maintenance")]
    return latest_per_key(keyed, ["id"], order).select("id", "cat", "subcat", "maintenance")


def current_product_versions(products: DataFrame) -> DataFrame:
    """Per short product key: the open version with the latest start (NULL last), then highest id."""
    open_versions = products.where(F.col("prd_end_dt").isNull() & F.col("prd_key").isNotNull())
    return latest_per_key(
        open_versions, ["prd_key"], [F.col("prd_start_dt").desc_nulls_last(), F.col("prd_id").desc_nulls_last()]
    )


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The current version of each product key with its category attributes."""
    current = current_product_versions(products).alias("p")
    cats = one_category_per_id(categories).alias("k")
    joined = current.join(cats, F.col("p.cat_id") == F.col("k.id"), "left")
    return joined.select(
        F.col("p.prd_key").alias("product_key"),
        F.col("p.prd_id").alias("product_id"),
        F.col("p.prd_nm").alias("product_name"),
        F.col("p.cat_id").alias("category_id"),
        F.col("k.cat").alias("category"),
        F.col("k.subcat").alias("subcategory"),
        F.col("k.maintenance").alias("maintenance"),
        F.col("p.prd_cost").alias("cost"),
        F.col("p.prd_line").alias("product_line"),
        F.col("p.prd_start_dt").alias("start_date"),
    )


def dimension_keys(bronze_customers: DataFrame, bronze_products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The key sets of the two dimensions, derived from bronze with one aggregate each.

    ``dim_customers`` holds one row per non-NULL customer id. ``dim_products``
    holds one row per short product key: every delivered key has a last
    version, whose end stays open, so each non-NULL key yields its short key.
    Neither set needs the dimension itself (no window, no ERP or category
    join), which keeps the fact's plan and the lookups' size checks cheap.
    """
    customer_keys = bronze_customers.where(F.col("cst_id").isNotNull()).select(
        F.col("cst_id").alias("customer_id")
    ).distinct()
    product_keys = bronze_products.where(F.col("prd_key").isNotNull()).select(
        product_short_key("prd_key").alias("product_key")
    ).distinct()
    return customer_keys, product_keys


def build_fact_sales(sales: DataFrame, dim_customers: DataFrame | None, dim_products: DataFrame) -> DataFrame:
    """Every silver order line with dimension keys; a key without a dimension row becomes NULL.

    Without ``dim_customers`` the customer ids stay as delivered. Reports that group lines by
    customer take these, and apply ``of_known_customers`` to the groups.

    Only the key columns of the dimensions take part, and both are unique, so
    the joins never add or drop lines, and a report that uses neither key
    does without them. Spark broadcasts a key set that it has measured to be
    small, and otherwise splits a customer or product with a large share of the lines.
    """
    products = dim_products.select(F.col("product_key").alias("__pk"))
    keyed = sales.join(products, F.col("sls_prd_key") == F.col("__pk"), "left")
    if dim_customers is None:
        keyed = keyed.withColumn("__ck", F.col("sls_cust_id"))
    else:
        customers = dim_customers.select(F.col("customer_id").alias("__ck"))
        keyed = keyed.join(customers, F.col("sls_cust_id") == F.col("__ck"), "left")
    return _fact_columns(keyed, product_key="__pk", customer_id="__ck")


def build_fact_from_stored(sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """As ``build_fact_sales``, for stored tables: runs jobs that find the keys without a dimension row.

    These are few next to the lines, which therefore stay where they are.
    """
    for key, known in (("sls_cust_id", dim_customers.select("customer_id")), ("sls_prd_key", dim_products.select("product_key"))):
        named = sales.select(key).where(F.col(key).isNotNull()).distinct()
        sales = blank_keys(sales, key, named.join(known, F.col(key) == F.col(known.columns[0]), "left_anti"))
    return _fact_columns(sales, product_key="sls_prd_key", customer_id="sls_cust_id")


def _fact_columns(keyed: DataFrame, product_key: str, customer_id: str) -> DataFrame:
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col(product_key).alias("product_key"),
        F.col(customer_id).alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def of_known_customers(groups: DataFrame, customers: DataFrame | None) -> DataFrame:
    """The rows of ``groups`` whose customer is in ``customers``; all rows when that is None.

    ``customers`` holds each customer once. A join of the lines themselves would bring all lines of a large
    customer into one task. A semi join is no better, as Spark moves it to where the lines are.
    """
    return groups if customers is None else groups.join(customers.select("customer_id"), "customer_id")


class Gold:
    """The gold model computed from bronze tables, built lazily and shared by reports.

    Bronze tables come from the landing folder ``root`` unless ``bronze``
    (a function of the table name) supplies them, e.g. from a warehouse.
    """

    def __init__(
        self, spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
        bronze: Callable[[str], DataFrame] | None = None,
    ):
        self.spark, self.root, self.as_of = spark, root, as_of
        self._bronze = bronze or (lambda table: read_bronze(spark, root, table))
        self._cache: dict[str, DataFrame] = {}

    def bronze(self, table: str) -> DataFrame:
        key = f"bronze:{table}"
        if key not in self._cache:
            self._cache[key] = self._bronze(table)
        return self._cache[key]

    def silver(self, table: str) -> DataFrame:
        key = f"silver:{table}"
        if key not in self._cache:
            self._cache[key] = silver_from_bronze(self.bronze(table), table, self.as_of)
        return self._cache[key]

    @property
    def dim_customers(self) -> DataFrame:
        if "dim_customers" not in self._cache:
            self._cache["dim_customers"] = build_dim_customers(
                self.silver("crm_cust_info"), self.silver("erp_cust_az12"), self.silver("erp_loc_a101")
            )
        return self._cache["dim_customers"]

    @property
    def dim_products(self) -> DataFrame:
        if "dim_products" not in self._cache:
            self._cache["dim_products"] = build_dim_products(
                last_product_versions(self.bronze("crm_prd_info"), self.as_of), self.silver("erp_px_cat_g1v2")
            )
        return self._cache["dim_products"]

    @property
    def customer_keys(self) -> DataFrame:
        return dimension_keys(self.bronze("crm_cust_info"), self.bronze("crm_prd_info"))[0]

    @property
    def fact_sales(self) -> DataFrame:
        if "fact_sales" not in self._cache:
            customer_keys, product_keys = dimension_keys(self.bronze("crm_cust_info"), self.bronze("crm_prd_info"))
            self._cache["fact_sales"] = build_fact_sales(
                self.silver("crm_sales_details"), customer_keys, product_keys
            )
        return self._cache["fact_sales"]

    @property
    def sales_as_delivered(self) -> DataFrame:
        """The sales fact with customer ids as delivered, also those of no known customer."""
        product_keys = dimension_keys(self.bronze("crm_cust_info"), self.bronze("crm_prd_info"))[1]
        return build_fact_sales(self.silver("crm_sales_details"), None, product_keys)


class StoredGold(Gold):
    """The gold model read from a warehouse folder written by the layer loads.

    Reports built on it scan the stored silver and gold tables instead of
    recomputing them from bronze.
    """

    def __init__(self, spark: SparkSession, warehouse: str, as_of: _dt.datetime = DEFAULT_AS_OF):
        super().__init__(spark, warehouse, as_of)
        self.warehouse = warehouse.rstrip("/")

    def _stored(self, layer: str, table: str) -> DataFrame:
        from tessera.sources.store import read_table

        key = f"{layer}:{table}"
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, f"{self.warehouse}/{layer}/{table}")
        return self._cache[key]

    def bronze(self, table: str) -> DataFrame:
        return self._stored("bronze", table)

    def silver(self, table: str) -> DataFrame:
        return self._stored("silver", table)

    @property
    def dim_customers(self) -> DataFrame:
        return self._stored("gold", "dim_customers")

    @property
    def dim_products(self) -> DataFrame:
        return self._stored("gold", "dim_products")

    @property
    def customer_keys(self) -> DataFrame:
        return self.dim_customers.select("customer_id")

    @property
    def fact_sales(self) -> DataFrame:
        return self._stored("gold", "fact_sales")

    @property
    def sales_as_delivered(self) -> DataFrame:
        return self.fact_sales


def _gold_job(table: str, content: str):
    def job(
        spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, warehouse: str | None = None
    ) -> DataFrame:
        path = table_path(warehouse or fresh_work_dir(spark, "warehouse"), "gold", table)
        return stored_table(getattr(Gold(spark, root, as_of), table), path)

    job.__name__ = table
    job.__doc__ = (
        f"Write the {content} of the landing folder ``root`` and return the stored rows.\n\n"
        "Without ``warehouse`` the table is written to a new folder."
    )
    return job


dim_customers = _gold_job("dim_customers", "customer dimension")
dim_products = _gold_job("dim_products", "product dimension")
fact_sales = _gold_job("fact_sales", "sales fact")


# Reference SQL (DuckDB dialect) for the gold tables, as CTE bodies over silver CTEs.
DIM_CUSTOMERS_BODY = """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_key, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
       d.bdate AS birthdate, c.cst_create_date AS create_date
FROM s_crm_cust_info c
LEFT JOIN (SELECT cid, bdate, gen FROM (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY bdate DESC NULLS LAST, gen ASC NULLS LAST) rn
    FROM s_erp_cust_az12 WHERE cid IS NOT NULL) WHERE rn = 1) d ON c.cst_key = d.cid
LEFT JOIN (SELECT cid, min(cntry) AS cntry FROM s_erp_loc_a101 WHERE cid IS NOT NULL GROUP BY cid) l
  ON c.cst_key = l.cid
"""

DIM_PRODUCTS_BODY = """
SELECT p.prd_key AS product_key, p.prd_id AS product_id, p.prd_nm AS product_name, p.cat_id AS category_id,
       k.cat AS category, k.subcat AS subcategory, k.maintenance AS maintenance, p.prd_cost AS cost,
       p.prd_line AS product_line, p.prd_start_dt AS start_date
FROM (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt DESC NULLS LAST,
                                 prd_id DESC NULLS LAST) rn
    FROM s_crm_prd_info WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL) WHERE rn = 1) p
LEFT JOIN (SELECT id, cat, subcat, maintenance FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY cat ASC NULLS LAST, subcat ASC NULLS LAST,
                                 maintenance ASC NULLS LAST) rn
    FROM s_erp_px_cat_g1v2 WHERE id IS NOT NULL) WHERE rn = 1) k ON p.cat_id = k.id
"""

FACT_SALES_BODY = """
SELECT s.sls_ord_num AS order_number, dp.product_key AS product_key, dc.customer_id AS customer_id,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM s_crm_sales_details s
LEFT JOIN (SELECT DISTINCT substr(prd_key, 7) AS product_key FROM crm_prd_info) dp ON s.sls_prd_key = dp.product_key
LEFT JOIN (SELECT DISTINCT cst_id AS customer_id FROM crm_cust_info) dc ON s.sls_cust_id = dc.customer_id
"""


def with_gold_sql(body: str, extra: list[tuple[str, str]] | tuple = ()) -> str:
    """A query over ``g_dim_customers``, ``g_dim_products`` and ``g_fact_sales`` plus ``extra`` CTEs."""
    gold = [
        ("g_dim_customers", DIM_CUSTOMERS_BODY),
        ("g_dim_products", DIM_PRODUCTS_BODY),
        ("g_fact_sales", FACT_SALES_BODY),
    ]
    return with_silver_sql(body, gold + list(extra))


DIM_CUSTOMERS_SQL = with_gold_sql("SELECT * FROM g_dim_customers")
DIM_PRODUCTS_SQL = with_gold_sql("SELECT * FROM g_dim_products")
FACT_SALES_SQL = with_gold_sql("SELECT * FROM g_fact_sales")
