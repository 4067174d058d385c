"""Declared schemas of the bronze and silver tables and the feeds that fill them.

Nothing in the sources is declared NOT NULL or keyed, so every column is
nullable. Columns are listed in file order: feed fields bind by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_INT = T.IntegerType()
_LONG = T.LongType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AUDIT_COLUMN = "dwh_create_date"

# Bronze: the raw extracts, typed but not cleaned.
BRONZE = {
    "crm_cust_info": _struct(
        ("cst_id", _LONG), ("cst_key", _STR), ("cst_firstname", _STR), ("cst_lastname", _STR),
        ("cst_marital_status", _STR), ("cst_gndr", _STR), ("cst_create_date", _DATE),
    ),
    "crm_prd_info": _struct(
        ("prd_id", _LONG), ("prd_key", _STR), ("prd_nm", _STR), ("prd_cost", _INT),
        ("prd_line", _STR), ("prd_start_dt", _TS), ("prd_end_dt", _TS),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", _STR), ("sls_prd_key", _STR), ("sls_cust_id", _LONG),
        ("sls_order_dt", _INT), ("sls_ship_dt", _INT), ("sls_due_dt", _INT),
        ("sls_sales", _INT), ("sls_quantity", _INT), ("sls_price", _INT),
    ),
    "erp_cust_az12": _struct(("cid", _STR), ("bdate", _DATE), ("gen", _STR)),
    "erp_loc_a101": _struct(("cid", _STR), ("cntry", _STR)),
    "erp_px_cat_g1v2": _struct(("id", _STR), ("cat", _STR), ("subcat", _STR), ("maintenance", _STR)),
}

# Silver: cleansed tables; each ends with the load-time audit column.
SILVER = {
    "crm_cust_info": _struct(
        ("cst_id", _LONG), ("cst_key", _STR), ("cst_firstname", _STR), ("cst_lastname", _STR),
        ("cst_marital_status", _STR), ("cst_gndr", _STR), ("cst_create_date", _DATE),
        (AUDIT_COLUMN, _TS),
    ),
    "crm_prd_info": _struct(
        ("prd_id", _LONG), ("cat_id", _STR), ("prd_key", _STR), ("prd_nm", _STR),
        ("prd_cost", _INT), ("prd_line", _STR), ("prd_start_dt", _DATE), ("prd_end_dt", _DATE),
        (AUDIT_COLUMN, _TS),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", _STR), ("sls_prd_key", _STR), ("sls_cust_id", _LONG),
        ("sls_order_dt", _DATE), ("sls_ship_dt", _DATE), ("sls_due_dt", _DATE),
        ("sls_sales", _INT), ("sls_quantity", _INT), ("sls_price", _INT), (AUDIT_COLUMN, _TS),
    ),
    "erp_cust_az12": _struct(("cid", _STR), ("bdate", _DATE), ("gen", _STR), (AUDIT_COLUMN, _TS)),
    "erp_loc_a101": _struct(("cid", _STR), ("cntry", _STR), (AUDIT_COLUMN, _TS)),
    "erp_px_cat_g1v2": _struct(
        ("id", _STR), ("cat", _STR), ("subcat", _STR), ("maintenance", _STR), (AUDIT_COLUMN, _TS),
    ),
}

# Load order of the six tables, and the feed (file name before the last '_') of each.
TABLE_ORDER = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2",
]
FEEDS = {
    "source_crm/cust_info": "crm_cust_info",
    "source_crm/prd_info": "crm_prd_info",
    "source_crm/sales_details": "crm_sales_details",
    "source_erp/cust_az12": "erp_cust_az12",
    "source_erp/loc_a101": "erp_loc_a101",
    "source_erp/px_cat_g1v2": "erp_px_cat_g1v2",
}
TABLE_FEED = {table: feed for feed, table in FEEDS.items()}

# Code lookups applied after trimming and upper-casing the raw code.
MARITAL_STATUS_CODES = {"M": "Married", "S": "Single"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender spellings, grouped by the label they mean.
ERP_GENDER_SYNONYMS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
# ERP country codes and aliases, by the name they stand for.
COUNTRY_ALIASES = {"United States": ["US", "USA"], "Germany": ["DE"]}
UNKNOWN_LABEL = "n/a"
