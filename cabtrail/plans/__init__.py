"""End-to-end plans: table loading, shared pipelines, reports and file-to-file jobs."""
