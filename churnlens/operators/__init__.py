"""DataFrame operators: cleaning, snapshots, catalog edits, profiling and statistics."""
