"""Preparation of text corpora for language-model training: filtering, deduplication, packing and formatting.

Each module holds one operator that takes and returns DataFrames, and one job
``(spark, folder)`` that applies it to the tables of a folder.
"""
