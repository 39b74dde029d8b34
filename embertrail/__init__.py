"""embertrail: load, type and enrich game-event JSON logs with Spark.

Staged JSON files are listed, validated and split into records; records
become typed event rows with file lineage; each event is located by joining
its IPv4 address to a table of address ranges, converted to local time and
labelled with weekday and time of day; the enriched table is kept current
with insert-if-absent merges, batch or streaming.

Sub-packages:

* ``functions`` - column expressions (JSON fields, event time, IPv4, local time)
* ``sources``   - staged files, raw and typed table loads, table I/O
* ``operators`` - views, range joins, enrichment, merges, deletes, reports
* ``plans``     - whole jobs over a directory of tables
* ``streaming`` - file ingest streams and the change feed
"""

__version__ = "0.1.0"
