"""Table operators: summaries, brand and vendor metrics, ranks, roll-ups, checks, sketches, graph and segments."""
