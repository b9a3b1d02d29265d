"""civicpulse: reputation trends of groups of short posts, built on Spark.

Posts are split into sentences, each sentence gets a class from 0 (very
negative) to 4 (very positive), a post's score is the length-weighted mean of
its sentence classes, and the scores are averaged per group and day.  A tuned
one-feature elastic-net line per group then says whether the group's
reputation rose.  Every step is a DataFrame transformation: scoring is a
narrow per-row projection, the daily series is one partial aggregation, and
tuning all groups and all candidates is one more aggregation plus per-group
arithmetic.

Subpackages:
  functions  column expressions (text, dates, JSON)
  operators  DataFrame-to-DataFrame steps (scoring, series, trend, ingest, ...)
  sources    readers for stored posts, crawl files and lookup tables
  sinks      writers for result documents and keyed stores
  plans      end-to-end jobs that chain the operators
  streaming  Structured Streaming versions of ingestion, scoring, daily
             means and the tuned trend

``python -m civicpulse --list`` lists the ready-to-run jobs.
"""

__version__ = "0.1.0"
