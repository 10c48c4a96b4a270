"""fieldhouse: league, venue and travel-cost analytics on Apache Spark.

The library turns raw robotics-league data (match result files, team and
event listings, saved search pages, an event feed, airport records and an
airfare survey) into leaderboards, nearest-venue capacity reports and
team-to-event flight cost estimates.  Every job is a DataFrame plan, so it
runs unchanged from a laptop to a large cluster.

Layout:

* ``sources``    readers and writers (Parquet tables, CSV, saved JSON, snapshots)
* ``functions``  column expressions (match key parsing, distances)
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      complete jobs that read a table folder and return a result
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
