"""DataFrame operators: record cleaning and validation, summaries, quality reports."""
