"""Spark jobs for a credit-incident register kept as a date-partitioned lake.

The register tracks, per client key (``cle_bdf``), when a client is watched
(``SURVEILLANCE``), listed (``INSCRIT``) and removed (radiation), answers
point-in-time status lookups (consultations), and publishes one CSV file per
area and day.  Everything here is expressed with Spark DataFrames and
Structured Streaming; no operator collects data rows to the driver.

Packages:

* ``functions`` - column expressions (key checks, digest arithmetic, dates, CSV text)
* ``sources``   - feed readers and intake, lake readers, lake writers
* ``operators`` - DataFrame -> DataFrame building blocks (lifecycle, audit, checks, metrics)
* ``plans``     - runnable jobs composing sources and operators over a tables folder
* ``streaming`` - incremental versions of the register, counts and audit jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
