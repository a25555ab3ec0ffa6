"""DataFrame-to-DataFrame operators; each works on a table and, where Spark allows, a stream."""
