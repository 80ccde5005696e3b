"""DataFrame operators: cleaning, statistics, joins and data quality."""
