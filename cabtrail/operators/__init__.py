"""DataFrame-to-DataFrame operators: metrics, stitching, summaries, revenue and reports."""
