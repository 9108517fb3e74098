"""Readers and decoders: tables, fetch responses, dump files, listings, CSV."""
