"""DataFrame-to-DataFrame operators over the typed sales fact and the till feed."""
