"""vidpulse: Spark jobs for streams of video popularity snapshots.

A poller lists the most popular videos of a region every few seconds. Each
listed video becomes one JSON message on a topic. This package turns that
stream into tables and reports:

* ``sources``    - read and write the topic, landed response bodies and tables
* ``functions``  - column expressions: message decoding, time parsing, counters
* ``operators``  - DataFrame -> DataFrame transforms (dedup, merge, marts, audits)
* ``streaming``  - Structured Streaming jobs (ingest, dedup, running state)
* ``plans``      - the batch jobs (Silver and Gold refresh) and the named queries

Every transform is a pure function of its input DataFrames so that the same
code serves batch and streaming, and Catalyst sees the whole plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
