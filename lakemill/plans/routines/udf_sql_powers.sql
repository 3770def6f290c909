SELECT event_id, value, value * value AS squared, value * value * value AS cubed FROM events
