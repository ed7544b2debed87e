"""DataFrame-to-DataFrame operators of the factor build, audit and analytics."""
