"""Football event analytics: scorers, results and standings, patterns of play, and data quality."""
