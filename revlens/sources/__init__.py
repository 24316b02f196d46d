"""Readers and writers: exports, files, the landing folder and warehouse tables."""
