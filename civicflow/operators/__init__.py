"""DataFrame -> DataFrame operators: relational idioms, table maintenance, spatial joins, privacy, validation."""
