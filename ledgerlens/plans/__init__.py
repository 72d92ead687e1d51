"""Named jobs over a folder of tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the tables as ``<name>.parquet``: txn_store,
labelled_txns, txn_messages, manual_entries, trend_requests and
fraud_model.  Jobs that write (snapshots, quarantines, streams) write under
the session's shared checkpoint folder and return what they wrote, read back.
"""
