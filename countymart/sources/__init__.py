"""Landed files and managed tables: CSV snapshots, survey payloads, versioned writes."""
