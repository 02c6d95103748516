"""DataFrame operators: click joins and counts, ranks, word counts, value lists, layout, cells and aggregates."""
