"""DataFrame -> DataFrame operators: cleaning, reports, profiles, history, upserts, estimates."""
