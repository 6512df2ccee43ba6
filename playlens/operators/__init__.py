"""DataFrame transformations over the event log."""
