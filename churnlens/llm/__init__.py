"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames; per-row Python works on Arrow
batches inside tasks, while Spark partitions, shuffles and joins the data.
"""
