"""DataFrame-to-DataFrame operators: extraction, graphs, counts, clustering, lookups,
time series and sketches."""
