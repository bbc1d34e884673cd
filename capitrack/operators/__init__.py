"""Generic DataFrame operators used by the jobs: row choice, joins, reshaping, columns, groups."""
