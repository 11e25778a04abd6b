"""Preparing text corpora for language-model training: cleaning, deduplication, scoring and packing.

Each module holds one operator with its own general interface; ``queries``
holds the functions of ``(spark, data_dir)`` that apply the operators to the
tables of a data folder. Nothing outside this package imports it.
"""
