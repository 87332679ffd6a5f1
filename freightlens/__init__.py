"""Freight arrival-time (ETA) analytics on Spark.

The package turns raw shipment extracts, lane risk snapshots, labelled uploads,
stored predictions and arrival reports into a warehouse, enriched predictions,
accuracy reports, scorecards and trained models.  Every operator is a function
from ``DataFrame`` to ``DataFrame`` built from Spark SQL expressions, so the
optimizer sees the whole plan.

Sub-packages:

* ``functions``  column expressions (codes, regions, time arithmetic, geometry)
* ``operators``  DataFrame transformations grouped by domain
* ``sources``    table readers, CSV ingest, file routing and result sinks
* ``plans``      complete jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming forms of ingest and scoring
"""

__version__ = "0.1.0"
