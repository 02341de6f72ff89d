"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or conversations);
:mod:`sensorflow.llm.jobs` runs them over a folder of tables.
"""
