"""DataFrame-to-DataFrame operators: cleaning, models, joins, reports, data tests, refresh merges and estimates."""
