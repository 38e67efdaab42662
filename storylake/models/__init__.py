"""Models trained on the story table: predictions, topics, recommendations and forecasts."""
