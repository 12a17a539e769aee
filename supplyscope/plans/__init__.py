"""Multi-step jobs: the analytics chain, reports, dashboard datasets, publishing and incremental merges."""
