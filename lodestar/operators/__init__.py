"""DataFrame-to-DataFrame operators of the peak summary and the scan."""
