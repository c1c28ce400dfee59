"""Multi-step jobs: the daily batch run, staging from stored pages, and the
named queries over a data folder."""
