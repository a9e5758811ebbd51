"""millrace: retail, traffic and payment marts on stock Apache Spark.

The package turns raw shop tables (orders, customer profiles, inventory
readings, web events, payment files, sessions) into report-ready tables:
bronze, silver and gold layers, sales and customer marts, streaming tables,
data-quality checks, versioned tables with change history, file-layout jobs
and synthetic source generation.  Every job is a DataFrame / Structured
Streaming plan; nothing is computed on the Spark driver.

Layout:

* ``functions`` - column expressions shared by the jobs (bands, hashes,
  text parsing, JSON fields).
* ``sources``   - reading source tables, the lake of catalog tables, files
  in and out (JSON, CSV), loading frames, literal inserts, generators.
* ``operators`` - reusable table operators: deduplication, latest-row
  upsert, segmented running scans, quality checks, versioned tables,
  partition refresh and file layout.
* ``plans``     - the marts and layers themselves, as DataFrame functions.
* ``streaming`` - Structured Streaming versions of the feeds.
* ``jobs``      - runnable entry points ``(spark, source_dir)`` that read
  the source tables, build what a job needs and return its result.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
