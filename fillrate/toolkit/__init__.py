"""Domain-independent Spark utilities: joins, ranking, file I/O and scratch storage."""
