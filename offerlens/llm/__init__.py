"""Preparation of text corpora for language-model training, as Spark operators.

Each module holds one operator with its general interface; ``queries`` applies
them to the tables of a corpus folder (``documents``, ``pages``, ``benchmark``,
``labels``, ``conversations``).
"""
