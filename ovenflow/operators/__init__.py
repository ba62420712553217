"""DataFrame operators: cleaning, reports, profiles, hourly features and scoring."""
