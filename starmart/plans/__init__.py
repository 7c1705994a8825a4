"""Load jobs: four end-to-end star schema builds, plus single-table loads."""
