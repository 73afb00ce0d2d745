"""Jobs: staging, the mart, checks, table maintenance and analyses."""
