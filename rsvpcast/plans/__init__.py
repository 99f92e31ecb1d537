"""End-to-end jobs over a directory of input tables.

Each public job takes ``(spark, source_dir)``: the directory holds the message
logs ``topic_users``, ``topic_user_friends``, ``topic_events``,
``topic_event_attendees``, ``topic_train`` and ``topic_requests``, plus the
``locale_lines`` lookup and the ``user_cells`` store dump, one Parquet table
each. Jobs that write (counted tables, summaries, models, logs) keep their
outputs and stream checkpoints under the cluster's shared folder; see
``rsvpcast.plans.store``.
"""
