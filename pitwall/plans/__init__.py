"""Models and jobs: staging, star schema, checks, analytics, models and warehouse jobs."""
