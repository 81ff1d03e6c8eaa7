"""Readers and writers: the raw sales feed, warehouse tables, CSV extracts."""
