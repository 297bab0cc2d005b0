"""Composed jobs: the export, its files, fingerprints and reconciliation."""
