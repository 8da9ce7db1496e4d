"""Structured Streaming jobs: continuous ingest, running counts and scoring.

Every job reads files as they arrive in a source folder, keeps its progress
in a checkpoint folder, and writes so that a stop and restart (or a replayed
micro-batch) neither loses nor duplicates rows.  ``trigger_once=True`` runs
the job until the files present at start are processed and then stops
(``availableNow``); otherwise it keeps polling.
"""
