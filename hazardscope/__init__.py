"""Disaster-impact analytics on Spark.

The package turns landed catalogue tables (impact items, hazard event items,
humanitarian appeals and a few small dimensions) into analysis tables:
1-in-N-year impact estimates, risk rankings, regional episodes of related
event reports and episode-shaped appeals.  Every job is a chain of DataFrame
transformations, so the same code runs on a laptop or a large cluster.

Sub-packages
------------
functions  Column expressions: code picking, quantity and date parsing,
           Python-literal decoding, ISO time parsing, link repair.
sources    Readers and writers: landed tables, declared schemas, CSV exchange.
operators  DataFrame-to-DataFrame building blocks (impacts, estimates,
           rankings, events, episodes, appeals, profiles, upserts, models).
plans      End-to-end jobs that read tables and write their reports.
streaming  Incremental and streaming versions of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
