"""DataFrame-to-DataFrame steps of the market, intake, sync and housekeeping jobs."""
