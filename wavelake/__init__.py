"""wavelake: a PySpark warehouse for yearly facility surveys and daily counts.

The package loads survey waves whose headers drift between years, merges them
into keyed entity tables, decodes integer answers through codebooks, checks
keys, and answers grouped, subquery and cross-dataset questions, all as
DataFrame and Spark SQL plans.

Layout:

* ``sources``   readers of the raw tables and wave files, the versioned
  warehouse, audit dumps.
* ``functions`` column expressions: recodes, codebooks, keys, text repair.
* ``operators`` DataFrame operators: join totals without the pairs, latest row
  per key, code profiles, key checks, pair samples.
* ``plans``     the survey, daily and college jobs and queries built from them.
* ``streaming`` Structured Streaming ingest of survey rows and daily reports.
"""

__all__ = ["surveys"]
