"""equilake: a Spark-native lake for daily equity prices and company fundamentals.

The package is organised by role:

* ``functions`` -- column expressions shared by every job (vendor date
  parsing, symbol and CIK normalisation, hashed surrogate ids, NaN handling).
* ``sources`` -- readers for landed inputs: listing files, raw bar files,
  vendor price and profile responses, company-facts documents.
* ``operators`` -- DataFrame -> DataFrame transformations: price lookups and
  summaries, market screens, the symbol universe, loads and upserts, the
  fundamentals star schema and key audits.
* ``sinks`` -- writers: partitioned tables, keyed replaces, CSV export.
* ``plans`` -- runnable jobs that wire tables to operators, one function per
  job taking ``(spark, data_dir, **params)``.
* ``streaming`` -- Structured Streaming versions of the ingest and upsert jobs.
"""

__version__ = "0.1.0"
