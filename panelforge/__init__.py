"""panelforge: Spark operators that turn raw yearly establishment-survey waves into analysis-ready panels.

The package is organised by kind of work:

* ``functions``  column expressions (sentinels, recodes, pay and share measures, factor levels)
* ``operators``  DataFrame -> DataFrame building blocks (joins, grids, keyed picks, numbering, fills,
  profiles, sector crosswalk, panel regressions)
* ``sources``    readers and writers (survey tables, a distributed Stata reader, CSV / Parquet sinks)
* ``plans``      the study pipelines that compose the operators, and the named jobs over a table folder
* ``streaming``  Structured Streaming versions of the ingest, dedupe, merge and monitoring jobs
"""

__version__ = "0.1.0"
