"""DataFrame operators: cleaning, the daily layer, roll-ups, reports, audits."""
