"""nearscore: rank short-term rental listings by the rated businesses around them.

The package is a set of DataFrame-in, DataFrame-out building blocks on Spark:

* ``functions``  column expressions (text casts, category splitting, ratings,
  geodesy, HTML link extraction);
* ``sources``    readers and writers for the raw inputs and the stored tables;
* ``operators``  reusable relational operators Spark lacks (radius join,
  newest-row-per-key merge, top-k per group);
* ``plans``      the data jobs themselves (listing ingest, business
  normalisation, scoring, search, city discovery, resumable runs);
* ``streaming``  Structured Streaming jobs (listing merge, request answering);
* ``jobs``       one entry point per job taking ``(spark, data_dir)``;
  ``python -m nearscore JOB DATA_DIR`` runs one from the command line.
"""

__version__ = "0.1.0"
