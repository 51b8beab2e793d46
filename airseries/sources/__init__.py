"""Readers and writers for archive files, landing zone payloads, warehouse tables and databases."""
