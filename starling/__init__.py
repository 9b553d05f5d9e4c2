"""starling: batch ELT and dimensional modelling on Spark.

Two jobs are built from plain DataFrame functions:

* rental listings: CSV extracts -> raw CSV snapshot per run -> staging table ->
  host, listing, location and room type dimensions plus a listing fact table;
* species records: one REST request per configured key -> accepted JSON bodies
  flattened -> raw CSV snapshot -> staging table -> a title-cased refined table.

Declared data-quality rules (not null, unique, between) run as one Spark pass
per table.  Around these sit history tables (current-state upserts, type-2
histories, run-to-run diffs), run reports, approximate sketches, streaming
ingest and a few MLlib models over the same listing data.
"""

__all__ = ["schemas", "session"]
