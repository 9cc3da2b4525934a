"""Sentiment analytics for large tables of short social-media texts, on Spark.

The package is organised by what a piece of code works on:

* ``functions``  column expressions: text cleaners, JSON paths, tokens, n-grams, vectors
* ``sources``    readers and writers: labelled corpus, stored API responses, CSV files, models
* ``operators``  DataFrame-to-DataFrame building blocks: splits, features, models, metrics, ranking
* ``plans``      the named reports and jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of ingestion and scoring
"""

__version__ = "0.1.0"
