"""Structured Streaming jobs that incrementally update stored tables.

Invoice lines and requests can arrive more than a year late and must still be processed, so no job sets a watermark.
State therefore grows with the number of keys; on a cluster, use the RocksDB state store.
"""
