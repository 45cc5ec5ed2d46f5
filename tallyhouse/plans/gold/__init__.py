"""Gold layer: the star schema used by analytical queries, models and dashboards."""
