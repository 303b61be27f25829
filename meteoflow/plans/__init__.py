"""Runnable jobs over a table folder.

Each job takes a session and the folder holding the tables (one
``<name>.parquet`` per table) and returns its result as a DataFrame; jobs
that write put their files in a fresh folder under the cluster's shared
checkpoint folder and return what they wrote, read back.
"""
