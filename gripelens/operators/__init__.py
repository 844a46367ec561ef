"""DataFrame operators: reusable transformations for jobs and queries."""
