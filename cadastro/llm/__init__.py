"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator over a table of documents: finding personal
data and secrets, scoring, deduplicating, decontaminating, filtering and mixing.
``queries`` applies them to the tables of one folder.
"""
