"""Readers for corpus and stop-list files and tables; sharded text writers and their readers."""
