"""Structured Streaming: the feed source, the graph stream, running totals, live
histograms and live leaders."""
