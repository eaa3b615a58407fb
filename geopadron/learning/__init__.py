"""Models trained on the registry, the gazetteer and manual review labels."""
