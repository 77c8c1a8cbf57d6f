"""The daily report and its ten summaries, as lazy DataFrame plans."""
