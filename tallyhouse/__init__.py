"""Transaction analytics for an online gaming platform, built on Apache Spark.

Deliveries and feeds are loaded into a warehouse of seven raw tables, converted to US dollars at the
last known exchange rate, validated, and aggregated into marts and reports. Every query is a function of
``(spark, data_dir)`` that returns a DataFrame; ``data_dir`` holds one ``<table>.parquet`` per table.
"""

__version__ = "0.1.0"
