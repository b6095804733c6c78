"""Structured Streaming jobs over the change feed and the raw lines.

Edits can arrive or be redelivered arbitrarily late and must not be dropped. The jobs therefore
use no watermarks and store state in RocksDB, where it is not bounded by executor memory.
"""
