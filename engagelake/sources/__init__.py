"""Readers and decoders of raw inputs: tables, API pages, landing files."""
