"""End-to-end jobs: publishing the lake, refreshing the warehouse, upserting bills."""
