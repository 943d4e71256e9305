"""End-to-end warehouse jobs: the nightly run, builds, incremental updates and maintenance."""
