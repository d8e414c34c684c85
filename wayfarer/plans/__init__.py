"""End-to-end jobs over a folder of tables, each with an independent SQL statement of its result."""
