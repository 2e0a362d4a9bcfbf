"""DataFrame-to-DataFrame operators: staging, the star schema and frequency
mart, the coverage analytics and the data-quality checks. None of them runs
an action."""
