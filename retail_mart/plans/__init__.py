"""End-to-end jobs: the load (build, validate, write, publish) and one job per report over a folder of tables."""
