"""Whole jobs: the batch graph build from feed and replies, the article path, exports,
the output rebuild and the dashboard refresh."""
