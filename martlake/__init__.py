"""martlake: retail data-platform jobs on Spark.

Turns raw sales sheets, order feeds, customer change feeds, clickstreams and
jewelry order lines into clean, keyed, query-ready tables with the public
DataFrame, Spark SQL, Structured Streaming and MLlib APIs.

Subpackages:

* ``sources``   -- reading raw files and source tables, and the table store
  (:class:`martlake.sources.lakehouse.Lakehouse`) that publishes tables safely.
* ``functions`` -- column expressions: name normalisation, date/clock parsing,
  epoch conversion, decimal narrowing.
* ``operators`` -- reusable DataFrame -> DataFrame operators: data-quality
  rules, surrogate keys and key audits, change-data capture, top-k.
* ``streaming`` -- incremental file ingestion and stream jobs.
* ``ml``        -- label coding, hash split and least-squares regression.
* ``plans``     -- the end-to-end jobs, each a function of
  ``(spark, source_dir)`` that reads the raw tables and returns a DataFrame.
"""

__version__ = "0.1.0"
