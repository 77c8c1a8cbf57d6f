-- Storing the report does not change it.
${daily_report}
