"""Preparation of text corpora for language-model training.

Each module holds one job over the tables ``documents``, ``pages``,
``benchmark``, ``labels`` or ``conversations``: a general operator on any
DataFrame, and a thin report function of ``(spark, data_dir)`` that applies the
operator to a whole table and returns digests of its result.
"""
