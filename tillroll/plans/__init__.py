"""Plans: the warehouse wiring, end-to-end jobs and one entry function per query."""
