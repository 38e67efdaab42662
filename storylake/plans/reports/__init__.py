"""Standard reports over the story table, their daily batch job, and ad-hoc SQL."""
