"""Jobs that compose operators and read from and write to the lake tables."""
