"""DataFrame operators: registry, extraction, sweep, history, trends and collector health."""
