"""DataFrame-to-DataFrame operators: cleaning, joins, summaries and reports."""
