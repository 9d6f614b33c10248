"""Readers: named tables, text files, file listings, Avro snapshots and message envelopes."""
