-- Going through the stored summaries does not change the report.
${daily_report}
