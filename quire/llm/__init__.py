"""Operators for preparing text as language-model training data.

Every operator takes and returns DataFrames and works on whole texts.  The
row-level numeric work runs on Arrow batches inside tasks; Spark partitions,
shuffles and joins.
"""
