"""DataFrame transformations shared by the load jobs, audits and reports."""
