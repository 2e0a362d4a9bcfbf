"""Composed jobs: building and publishing the models, the ingest, the daily
refresh and the coverage dashboard."""
