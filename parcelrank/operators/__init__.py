"""DataFrame -> DataFrame operators of the scoring job."""
