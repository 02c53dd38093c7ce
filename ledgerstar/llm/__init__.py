"""Operators for preparing language-model training data.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them, with production settings, to a folder of tables
(``documents``, ``pages``, ``embeddings``, ``benchmark``, ``labels``,
``conversations``). Where an operator needs Python it works on whole Arrow
batches with numpy; Spark partitions, shuffles and aggregates the data.
"""
