"""Rating analytics on Spark: load and audit rating logs and catalogues, derive
features, make repeatable covered hold-out splits, fit additive effect models,
compare them by held-out error, and ingest delivered ratings in batch or as a
stream."""

__version__ = "0.1.0"
