"""Readers and writers: parquet tables, labelled CSV files and the transaction topic."""
