"""Plans: the warehouse's jobs as compositions of DataFrame transforms."""
