"""The warehouse's jobs: silver cleansing, quality checks, gold model, reports and loads.

Each job exists twice: as a pure transformation of DataFrames, and as a
function of ``(spark, root)`` that reads the bronze tables from the landing
folder ``root`` and returns its result.
"""
