"""Product search: the results returned by the database and those displayed in each browser."""
