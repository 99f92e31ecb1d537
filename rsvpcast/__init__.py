"""rsvpcast: predict which social events a user will be interested in, on Spark.

The package turns comma-separated record streams (users, friendships, events,
RSVPs, labelled training pairs and scoring requests) into de-duplicated tables,
summarises the friend graph and attendance, builds one feature table shared by
training and scoring, fits a random forest, scores requests in batch or with
Structured Streaming, clusters events by their word counts, and publishes the
results to files and relational databases.

Layout:

- ``functions``: ``Column -> Column`` expressions (field splitting, time parsing,
  profile codes, location matching).
- ``sources``: readers for message logs, streams, the locale lookup and
  wide-column cells.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (decoding, latest
  record, summaries, features, skew-safe joins).
- ``sinks``: counted tables, snapshots, exports, idempotent appends, JDBC.
- ``ml``: the interest classifier and event clustering.
- ``streaming``: micro-batch runners, sliding windows, stateful counts, ingest.
- ``plans``: end-to-end jobs over a directory of input tables.
"""

__version__ = "0.1.0"
