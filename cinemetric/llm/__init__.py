"""Preparation of large text corpora for model training, as Spark jobs."""
