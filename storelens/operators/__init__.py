"""DataFrame-to-DataFrame operators: de-duplication, calendars, periods,
reports, audits, grid reshaping, survey parsing and loads."""
