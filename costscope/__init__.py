"""costscope: cloud cost governance analytics on Apache Spark.

The package turns a cloud billing export, resource listings, CPU metric
series and budget definitions into cost, waste, scheduling and budget
answers.  Every operator is a function from DataFrames to a DataFrame built
from built-in Spark expressions, so Catalyst plans it and the work scales
with the cluster.

Layout:

* ``costscope.sources``    readers with declared schemas and the flattening
  of nested exports and listings.
* ``costscope.functions``  column expressions shared by the operators
  (UTC dates, exact money, business hours, path segments).
* ``costscope.operators``  the analytic operators: spend, anomalies,
  invoices, CPU, waste, scheduling, budgets and forecasts.
* ``costscope.plans``      jobs that write tables: reports, ingestion,
  merges into persistent state.
* ``costscope.streaming``  Structured Streaming versions of the jobs that
  must follow data as it arrives.
* ``costscope.jobs``       one runnable job per question, reading the
  standard table layout of a directory.
"""

__version__ = "0.1.0"
