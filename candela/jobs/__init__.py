"""Ready-to-run jobs: each takes a session and a folder of landed tables.

The folder holds ``listings.parquet``, ``fetches.parquet`` and
``raw_bars.parquet``. Each job returns a DataFrame; nothing is collected.
Jobs that keep tables (appends, restarts, streams, the forecast's side
outputs) write them below the session's checkpoint folder.
"""
