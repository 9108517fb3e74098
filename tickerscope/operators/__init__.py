"""DataFrame-to-DataFrame operators over the snapshot history."""
