"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing and packing.

Operators take and return DataFrames. A document table has an integer ``doc_id`` and a ``text`` column. Each
module ends with a query function that takes ``(spark, data_dir)`` and applies its operator to a full stored table.
"""
