"""Readers and writers: tile folders, SequenceFile archives, Parquet stores."""
