"""clinlake: hospital operations data turned into a reporting-ready star schema on Spark.

The library is a set of composable DataFrame functions:

* ``clinlake.functions`` - column rules (parsing, normalising, masking, exact ratios);
* ``clinlake.sources`` - staging readers, CSV parsing from text lines, sinks;
* ``clinlake.operators`` - table-level jobs (cleansing, deduplication, keys,
  star schema, KPIs, change capture and merge, quality reports, governance);
* ``clinlake.streaming`` - Structured Streaming jobs over the change feeds;
* ``clinlake.plans`` - end-to-end jobs that read a folder of staging tables.
"""

__version__ = "0.1.0"
