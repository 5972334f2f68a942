"""DataFrame operators: parsing, aggregation, sorting, joins and sketches."""
