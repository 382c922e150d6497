"""DataFrame -> DataFrame operators of the PM2.5 workflow."""
