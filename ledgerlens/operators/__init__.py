"""DataFrame operators: features, scoring, store upserts, analytics and reports."""
