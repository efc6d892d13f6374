"""Readers and writers with declared schemas: tables, message payloads, run history."""
