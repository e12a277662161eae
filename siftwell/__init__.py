"""siftwell: clean, correct and analyse questionnaire exports on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators that compose with
``DataFrame.transform``:

* ``sources``   reading raw exports, reviewed logs and analysis plans; sinks.
* ``operators`` harmonisation, deduplication, place-code resolution, quality
  checks, the cleaning log, form tables and estimators.
* ``functions`` column-level helpers (missing values, numbers, digits, dates).
* ``plans``     whole jobs over a folder of exports: detection, correction,
  analysis and publication, plus one job per operator.
* ``streaming`` incremental landing of exports that arrive over time.
"""

__version__ = "0.1.0"
