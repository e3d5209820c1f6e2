"""Readers and writers: tables, CSV, JSON documents, logs, snapshots and topics."""
