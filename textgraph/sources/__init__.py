"""Readers: table files, article deliveries, the broker feed and annotator replies."""
