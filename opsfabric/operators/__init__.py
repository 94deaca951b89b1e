"""DataFrame-to-DataFrame operators: filters, joins, ordering within groups, profiles, regression, link chains."""
