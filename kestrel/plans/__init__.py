"""Runnable jobs: each reads the tables it needs from a tables folder
(``<folder>/<table>.parquet``), runs the operators and returns a DataFrame.
Jobs that write output put it in a fresh folder under the session's
checkpoint root (see :mod:`kestrel.session`)."""
