"""DataFrame-to-DataFrame operators: graph algorithms, joins and reports."""
