"""Table operators of the report: cleaning, pair profiles, exclusions,
metrics, ranking, audits and profiles."""
