"""Composed jobs: the rating study, delivery ingestion and scoring, one function per job."""
