"""tessera: a Spark-native bronze/silver/gold warehouse for CRM and ERP extracts.

The library loads raw CSV feed lines into typed bronze tables, cleanses them
into silver tables, runs data-quality checks, and builds a gold star schema
with reports on top. Every step is a DataFrame transformation, so Catalyst
plans it and the cluster runs it.
"""

from tessera.settings import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
