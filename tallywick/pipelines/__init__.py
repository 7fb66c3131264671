"""The library's cleaning steps and classifiers as stages of a ``pyspark.ml.Pipeline``.

A fitted pipeline stores its imputation values, clipping bounds, encodings and scaling parameters with its model.
It is saved and loaded like any ``PipelineModel`` and scores raw, unlabelled rows. The stages can be combined with
built-in MLlib stages, and their settings are standard params that work with MLlib's tuning tools.
"""
