"""Preparation of language-model training data on Spark.

Each module holds one operator on a DataFrame of texts; ``jobs`` applies them to
a folder of corpus tables.
"""
