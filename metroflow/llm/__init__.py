"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes DataFrames and keeps its real outputs
(texts, spans, files, sequences); ``queries`` applies them to the tables of a
data folder.  Nothing else in the library imports this package.
"""
