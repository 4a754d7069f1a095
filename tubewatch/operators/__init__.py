"""DataFrame-to-DataFrame operators over the history, the topic and API responses."""
