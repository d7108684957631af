"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and a function of
``(spark, tables_dir)`` that applies it to its table. Text-heavy steps run in
Arrow batches through ``mapInArrow`` and work on whole batches of UTF-8 bytes
with numpy (``text``); everything that crosses rows is a Spark join or
aggregation.
"""
