"""Idempotent batch jobs. Each reads one layer, applies operators and writes the next."""
