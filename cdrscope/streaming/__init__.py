"""Structured Streaming versions of the jobs.

* :mod:`~cdrscope.streaming.ingest`   – record files to records and quarantine;
* :mod:`~cdrscope.streaming.counters` – closed-bucket counters, statistics and
  the outage mask;
* :mod:`~cdrscope.streaming.sessions` – live open-session counts;
* :mod:`~cdrscope.streaming.scores`   – rolling scores and the event log.

Every query takes its checkpoint location as an argument and writes
retry-safe outputs, so it can be stopped and restarted at any point.
"""
