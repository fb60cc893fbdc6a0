"""statframe: statistical learning on large tables, written as Spark jobs.

Every operator takes and returns Spark DataFrames.  Row work runs on the
executors through Spark SQL expressions, joins, aggregates and windows; only
small summaries (moment matrices, centres, counts per partition) reach the
Spark driver, where NumPy solves the small dense problems.

Subpackages:

* ``sources``   -- declared table schemas, CSV/ZIP scans and sinks, stage caching.
* ``functions`` -- column expressions: seeded hashing, vector algebra, links.
* ``operators`` -- reusable table operators (moments, fits, neighbours, ...).
* ``plans``     -- end-to-end jobs over the appraisal, contest, school,
  embedding, document and weather tables.
* ``streaming`` -- Structured Streaming upserts with checkpointed progress.
"""

__version__ = "0.1.0"
