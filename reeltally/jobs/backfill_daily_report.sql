-- However the history is cut into ranges, they add up to the whole report.
${daily_report}
