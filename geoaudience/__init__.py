"""Location, audience and household analytics on Spark DataFrames.

The package is organised by what each layer does:

* ``functions`` -- Column -> Column expressions (grid cells, distances,
  address cleaning, IPv4 parsing).  All are built from ``pyspark.sql.functions``
  so they stay inside whole-stage code generation.
* ``operators`` -- DataFrame -> DataFrame building blocks (geofence expansion,
  join-updates, skew-safe numbering, connected components).
* ``sources`` -- reading and writing tables and files (Parquet, delimited text,
  catalog tables, partition overwrites, exports).
* ``plans`` -- the jobs: campaign delivery, campaign performance, household
  resolution, list upkeep, daily signal statistics and parcel resolution.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
