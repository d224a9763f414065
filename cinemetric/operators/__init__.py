"""DataFrame-to-DataFrame operators of the catalog load and its reports."""
