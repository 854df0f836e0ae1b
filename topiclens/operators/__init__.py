"""DataFrame-to-DataFrame operators: corpus statistics, topic reports,
keyword scoring, neighbour search, blocklists and the article store."""
