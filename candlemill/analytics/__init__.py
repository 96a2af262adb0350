"""Analytics beyond the daily report. Unless noted, functions take live bars and filter out unusable ones."""
